"""Quality, language, toxicity, near copies and the pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2, sqrt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import language, near_texts, quality, toxicity
from basketry.llm.queries import held_out
from basketry.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, kept string"


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts made up for the test: nulls, repeats and shared passages."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    base = rng.choices(words, k=120)
    texts = [None, "", "?!", "a b", "A  b", " ".join(base), " ".join(base), " ".join(base[:-3])]
    for _ in range(12):  # copies with one changed word each, alike to the base more than to each other
        copy = list(base)
        copy[rng.randrange(5, 115)] = "changed"
        texts.append(" ".join(copy))
    texts += ["\n".join(["one line again"] * 9 + ["", " ", "x # y"]), " ".join(rng.choices(words, k=120))]
    texts += [" ".join(base[:60] + rng.choices(words, k=60))]
    return spark.createDataFrame([(i, t, "en", "old") for i, t in enumerate(texts)], DOCS)


def test_near_texts_match_all_pairs(spark, made_up, medium_dir):
    for docs in (made_up, read_table(spark, medium_dir, "documents")):
        rows = docs.select("doc_id", "text").collect()
        sets = {}
        for r in rows:
            w = (r.text or "").lower().split()
            if w:
                sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        group = {r.doc_id: r.doc_id for r in rows}
        holders = {}
        for i in sorted(sets):
            for run in sets[i]:
                holders.setdefault(run, []).append(i)
        for i in sorted(sets):
            for j, both in Counter(j for run in sets[i] for j in holders[run] if j > i).items():
                if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
        found = near_texts.group_near_texts(docs).collect()
        assert {r.doc_id: r.component_id for r in found} == group


def test_texts_with_different_repeat_counts_are_compared():
    sets = [list(range(100)), list(range(8, 108)), list(range(500, 600))]
    apart = [[k] * near_texts.REGISTERS for k in range(3)]  # no register agrees
    columns = {"entry": [1, 2, 3], "grouped": [1, 2, 3], "block": [0] * 3, "low": [0] * 3, "high": [0] * 3, "band": [0] * 3}
    rows = pa.table(columns | {"signature": pa.array(apart, pa.list_(pa.int32())), "shingles": pa.array(sets, pa.list_(pa.int32()))})
    assert near_texts.links_between_groups(rows, 0.8) == [(1, 2)]


def test_one_row_of_each_group_stays(spark):
    import corpus_pipeline

    rng = random.Random(9)
    a, b, c, d = (" ".join(str(rng.randrange(10**6)) for _ in range(80)) for _ in range(4))
    # made up for the test: a load that was repeated, and documents without an id
    rows = [(1, a)] * 3 + [(2, a + " more")] * 2 + [(3, b), (None, b), (None, c), (None, c), (4, None), (5, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_texts.group_near_texts(docs.where("doc_id IS NOT NULL")).collect()
    assert sorted(map(tuple, found)) == [(1, 1)] * 3 + [(2, 1)] * 2 + [(3, 3), (4, 4), (5, 5)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (3, b), (None, c), (4, None), (5, d)])


def test_texts_are_shuffled_once_to_keep_one_of_each_group(spark, capsys):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    corpus_pipeline.keep_one_of_near_copies(spark, docs, "").explain("formatted")
    plan = capsys.readouterr().out
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*text#", plan)
    assert len(moved) == 1


def test_quality_measures_match_plain_python(spark, made_up):
    references = quality.language_references(made_up)
    rows = quality.judge_quality(made_up, references).collect()
    assert len(rows) == made_up.count()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [t for t in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", t)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(made_up.limit(0), []).count() == 0


def histograms(text, listed):
    """Shares of the character classes and of the listed words, all others last."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    classes = [len(re.findall(p.replace(r"\p{Lu}", "[A-Z]"), text)) for p in quality.CLASSES.values()]
    classes = [max(0, sum(map(len, words)) - sum(classes)), *classes]
    uses = Counter(text.lower().split())
    uses = [uses[w] for w in listed]
    uses.append(len(words) - sum(uses))
    return [[n / sum(counts) for n in counts] for counts in (uses, classes)]


def jensen_shannon(p, q):
    def half(a, b):
        return sum(x * log2(2 * x / (x + y)) for x, y in zip(a, b) if x) / 2

    return sqrt(max(0.0, half(p, q) + half(q, p)))


def test_quality_distances_match_plain_python(spark):
    rng = random.Random(5)
    # made up for the test: two languages that share some of their common words
    words = {"aa": ["ka", "lo", "mi", "the"], "bb": ["the", "su", "re", "mi", "Mi"]}
    rows = [
        (i, " ".join(rng.choice(words[lang]) if rng.random() < 0.6 else f"{rng.randrange(10**6)}," for _ in range(150)), lang)
        for i, lang in enumerate(["aa", "bb"] * 5)
    ]
    docs = spark.createDataFrame([*rows, (10, None, "aa"), (11, "ka lo", None), (12, "", "cc")], "doc_id long, text string, lang string")
    listed = ["ka", "lo", "mi", "re", "su", "the"]
    whole = [histograms(" ".join(t for _, t, lang in rows if lang == name), listed) for name in ("aa", "bb")]
    references = quality.language_references(docs)
    assert [r.lang for r in references] == ["aa", "bb"]
    assert all(sorted(r.words) == listed for r in references)
    found = {r.doc_id: r for r in quality.judge_quality(docs, references).collect()}
    for doc_id, text, _ in rows:
        own = histograms(text, listed)
        nearest = min([jensen_shannon(a, b) for a, b in zip(own, theirs)] for theirs in whole)
        assert [found[doc_id].word_distance, found[doc_id].class_distance] == pytest.approx(nearest, abs=1e-9)
    assert all(found[i].word_distance is None for i in (10, 11, 12))
    assert quality.language_references(docs.limit(0)) == []
    numbers = spark.createDataFrame([(1, "12 34 " * 60, "aa")], docs.schema)  # no common word at all
    assert quality.judge_quality(numbers, quality.language_references(numbers)).first().word_distance == 0


def test_quality_refuses_made_up_words(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    references = quality.language_references(docs)
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) + "x" for _ in range(200)) for _ in range(5)]
    invented = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not any(r.kept or r.base_failed for r in quality.judge_quality(invented, references).collect())
    good = read_table(spark, medium_dir, "labels").where("quality = 1").select("doc_id").distinct()
    judged = quality.judge_quality(docs.join(good, "doc_id", "left_semi"), references).where("n_words >= 100")
    share = judged.agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert share > 0.99


def test_quality_refuses_text_full_of_symbols(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    references = quality.language_references(docs)
    clean = " ".join(docs.where("lang = 'en'").first().text.split() * 3)[:3000]
    rows = [(1, clean), (2, re.sub(r"(\w+)", r"\1###", clean))]
    spoilt = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), references)
    distance = {r.doc_id: r.class_distance for r in spoilt.collect()}
    assert distance[1] < quality.QualityRules().class_distance < distance[2]


def test_language_of_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    model = language.train_languages(docs, ~held_out())
    found = docs.where(held_out()).select("lang", language.predict_language(docs, model, F.col("text")).alias("p"))
    right = found.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark, made_up):
    model = language.train_languages(made_up, F.lit(True))
    found = made_up.select("text", language.predict_language(made_up, model, F.col("text")).alias("p"))
    for r in found.collect():
        assert r.p.lang == ("en" if re.search("[a-z]", r.text or "") else "und")
        assert 0 <= r.p.score <= 1
    nothing = language.train_languages(made_up, F.lit(False))
    assert nothing.decide(None) == ("und", 0.0)


def test_documents_without_a_language_label_stay(spark, medium_dir):
    import corpus_pipeline

    docs = read_table(spark, medium_dir, "documents").where("text RLIKE '[a-z]'").select("doc_id", "text", "lang")
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "?! 12", None)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, unnamed.union(odd), "")
    assert kept.count() == docs.count() == kept.where("doc_id >= 0 AND lang IS NULL").count()
    assert corpus_pipeline.keep_good_text(spark, kept, "").count() > 0.7 * docs.count()
    some = docs.withColumn("lang", F.when(~held_out(), F.col("lang")))
    filled = corpus_pipeline.keep_known_languages(spark, some.union(odd), "").withColumnRenamed("lang", "found")
    right = filled.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("found")).cast("int")), F.count("*"))
    assert right.first()[0] > 0.97 and right.first()[1] == docs.count()


def test_toxic_words_are_learned_from_examples_and_unlabelled_text(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("klmnop", k=4)) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):  # insults made up for the test
        toxic = i % 8 == 0
        text = rng.choices(words, k=40) + ["zorbelhead"] * toxic
        rows.append((i, " ".join(text)))
        if i % 3 == 0:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, marks, F.col("doc_id") < 400)
    assert model.score(f"{words[0]} zorbelheads {words[1]}") >= 0.3 > model.score(" ".join(words[:30]))
    assert 0 <= model.score("") < 0.3
    assert toxicity.train_toxicity(docs, marks.limit(0), F.lit(True)).score("x") < 0.3


def test_pipeline_keeps_clean_documents_and_packs_them(spark, small_dir):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == columns, name
        assert kept.count() > 0.7 * docs.count(), name
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.select("doc_id").distinct().count() > 0.5 * docs.count()
