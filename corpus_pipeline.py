"""Prepare a document table as training sequences, stage by stage.

Each stage gets what its predecessor kept. Stages write their result as
Parquet below the session's shared checkpoint folder and read it back, so a
lost executor costs one stage's tasks, not the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.llm import language, near_texts, packing, quality
from basketry.llm.lineage import cut_lineage
from basketry.llm.queries import held_out
from basketry.llm.tokenizer_files import BYTE_BPE, tokenizer_path
from basketry.session import work_root
from basketry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised.

    These are null and empty texts and those without a letter. A null ``lang``
    of the others becomes the recognised language, so that the next stage
    compares them with it; it stays null if no document names one to learn from.
    """
    model = language.train_languages(docs, ~held_out())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict_language(docs, model, F.col("text"))
    # a one-row inline keeps the filter from running the prediction again
    judged = docs.select("*", F.inline(F.array(found)).alias("_found", "_score"))
    filled = judged.where(F.col("_found") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "_found"))
    return filled.select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those unlike ordinary text."""
    judged = quality.judge_quality(docs, quality.language_references(docs))
    return judged.where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-equal texts.

    Repeated rows stay once. A document without an id stays if none of its
    near copies has one and its text's key is the least.

    The keys to keep are stored first, which frees the disk that finding them
    took. Texts then move once: repeated rows meet where their key was joined.
    """
    keyed = docs.withColumn("_key", near_texts.text_key())
    groups = near_texts.group_near_texts(keyed, "_key")
    first = cut_lineage(groups.where("_key = component_id").select("_key"))
    kept = keyed.join(first, "_key", "left_semi")
    return kept.dropDuplicates(["_key", "text"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
