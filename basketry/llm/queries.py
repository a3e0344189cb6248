"""The operators applied to the tables of a data folder.

Each function takes a session and the folder and returns one row per document,
page, vector or piece, whatever the operator's own outputs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketry.llm import (
    hard_negatives,
    language,
    main_text,
    merges,
    mixing,
    near_texts,
    near_vectors,
    packing,
    quality,
    token_counts,
    toxicity,
    url_rules,
    whitening,
)
from basketry.llm.tokenizer_files import BYTE_BPE, WORD_BPE, tokenizer_path
from basketry.llm.vectors import of_usual_length, whole_numbers
from basketry.sources.tables import read_table

#: Hosts and path prefixes with what to do about them.
URL_RULES = [
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
]
TOKEN_LIMIT = 1024
TOXIC_FROM = 0.3
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = [5, 2, 1]


def held_out() -> Column:
    """A quarter of the documents, by their id; nothing is learned from them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return F.coalesce(part == 2, F.lit(False))


def pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path(BYTE_BPE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-equal texts of every document; one of each group is kept.

    Documents without an id are grouped by a key made from their text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    keyed = docs.select(near_texts.text_key().alias("key"), "text")
    made = F.col("key") >= near_texts.MADE_FROM
    return near_texts.group_near_texts(keyed, "key").select(
        F.when(~made, F.col("key")).alias("doc_id"),
        "component_id",
        (F.col("key") == F.col("component_id")).alias("kept"),
    )


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept.

    Embeddings without an id are kept unless their group has one with an id.
    """
    found = near_vectors.link_near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures, distances to ordinary text and the verdict per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    references = quality.language_references(docs)
    return quality.judge_quality(docs, references).drop("text", "lang")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_languages(docs, ~held_out())
    found = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        language.predict_language(docs, model, F.col("text")).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        toxicity.score_toxicity(docs, model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select(
        "doc_id", merges.encode_and_decode(spark, F.col("text"), tokenizer_path(WORD_BPE)).alias("found")
    )
    return found.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def measure_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = read_table(spark, data_dir, "documents")
    tokens = token_counts.count_tokens(spark, F.col("text"), tokenizer_path(BYTE_BPE))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages)
    return found.select(
        "page_id",
        "url",
        F.col("main_text").alias("text"),
        F.length("main_text").cast("long").alias("n_chars"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).drop("url")


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in steps of 1/256.

    Every seventh embedding counts as of the next label, so that the labels are
    not just the clusters of the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"),
        label.cast("long").alias("label"),
        whole_numbers(F.col("embedding"), 256).alias("vector"),
    )
    return hard_negatives.mine_hard_negatives(of_usual_length(vectors, "vector"), F.col("id") % 50 == 0)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, F.col("doc_id"), F.col("source"), F.col("text"), SOURCE_WEIGHTS)
    taken = mix.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.drop("row")


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding, in steps of 1/1024, along its leading components."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding"), 1024, 100_000).alias("vector")
    )
    vectors = of_usual_length(vectors, "vector")
    model = whitening.fit_whitening(vectors.select("vector"))
    found = vectors.select("vec_id", whitening.whiten(F.col("vector"), model).alias("found"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
