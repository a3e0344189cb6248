"""Source mixing, whitening and hard negatives against plain versions."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import eigen, hard_negatives, mixing, queries, vectors, whitening
from basketry.sources.tables import read_table


def _targets(sizes: dict, weights: list[float], repeats: int) -> dict:
    """Share by weight, stop at the limit, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped, total = {}, sum(sizes.values())
    while True:
        rest = total - sum(stopped.values())
        shares = sum(w for s, w in weight.items() if s not in stopped)
        target = {s: rest * w / shares for s, w in weight.items() if s not in stopped}
        above = {s: repeats * sizes[s] for s, t in target.items() if t > repeats * sizes[s]}
        if not above:
            return target | stopped
        stopped |= above


@pytest.fixture(scope="module")
def documents(spark):
    """Made up for the test: odd white space, nulls, repeated rows and a very long text."""
    texts = [None, "", " \n\t", "a", " a b\x0bc\r\n", "one two  three\tfour ", "w " * 30_000]
    rows = [(i % 90, texts[i % len(texts)], "abcd"[min(i % 9, 3)], "own") for i in range(300)]
    rows += [(None, "x y z", None, "own")] * 3 + [(7, "p q", "B", "own")] * 40
    rows += [(1000 + i, "w " * (i % 50), "hot", "own") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)


def test_mix_reaches_the_targets(documents):
    def mixed(docs):
        return mixing.mix_sources(docs, F.col("doc_id"), F.col("source"), F.col("text"), [5, 2, 1], block_words=64)

    rows = mixed(documents).collect()
    sizes, taken, per_row, pieces = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(list)
    for doc in documents.collect():
        sizes[doc.source] += len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
    for r in rows:
        taken[r.source] += r.words
        per_row[r.row].append(r)
        if r.slot is not None:
            pieces[r.slot].append(r)
    assert len(per_row) == documents.count()
    expected = _targets(sizes, [5, 2, 1], 3)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert 0 <= r.start and r.start + r.words <= r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in expected.items())
    assert all(sum(r.words for r in found) <= 3 * found[0].size for found in per_row.values())

    # every stretch of the schedule holds the sources close to their shares
    total, so_far, each = sum(expected.values()), 0, defaultdict(int)
    for slot in sorted(pieces):
        for r in pieces[slot]:
            so_far, each[r.source] = so_far + r.words, each[r.source] + r.words
        assert all(abs(each[s] - so_far * t / total) <= 12 * 64 for s, t in expected.items())

    def key(rows):
        return sorted((str(r.doc_id), str(r.source), r.size, str(r.slot), r.start, r.words) for r in rows)

    assert key(mixed(documents.repartition(2)).collect()) == key(rows)
    assert mixed(documents.limit(0)).count() == 0


def test_mix_query_takes_documents_whole_but_at_the_ends(spark, small_dir):
    rows = queries.mix_documents(spark, small_dir).collect()
    assert len(rows) == read_table(spark, small_dir, "documents").count()
    target, taken = {}, defaultdict(int)
    for r in rows:
        target[r.source_size, r.target] = r.target
        taken[r.source_size, r.target] += r.taken
    assert all(abs(taken[k] - t) <= 1 for k, t in target.items())


@pytest.mark.parametrize(
    "matrix",
    [np.eye(4), np.zeros((3, 3)), np.ones((2, 2)), np.ones((5, 5)), np.diag([3.0, 3, 3, 1]), np.cov(np.random.default_rng(5).random((20, 400)))],
    ids=["identity", "zero", "two equal", "rank one", "cluster", "full"],
)
def test_leading_eigenvectors(matrix):
    values, axes = eigen.leading_eigenvectors(matrix, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-13)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-13)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)


def test_whitening_matches_numpy(spark, odd_dir):
    table = read_table(spark, odd_dir, "embeddings")
    kept = {}
    for r in table.collect():
        if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding):
            kept[r.vec_id] = np.floor(1024 * np.array(r.embedding, dtype=np.float64)).astype(np.int64) + 100_000
    x = np.stack(list(kept.values()))
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    whitened = {i: (v - sums / n) @ axes[:, :8] / np.sqrt(values[:8]) for i, v in kept.items()}
    rows = queries.whiten_vectors(spark, odd_dir).collect()
    assert len(rows) == 8 * n
    signs = {r.component: np.sign(r.whitened * whitened[r.vec_id][r.component - 1]) for r in rows[:8]}
    for r in rows:
        assert r.n == n and r.deviation == ((n * kept[r.vec_id] - sums) ** 2).sum()
        assert signs[r.component] * r.whitened == pytest.approx(whitened[r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum()) and r.identity_error < 1e-10


def test_whitening_of_few_vectors(spark):
    def fitted(rows):
        return whitening.fit_whitening(spark.createDataFrame([(r,) for r in rows], "vector array<long>"))

    assert fitted([]).n == 0
    assert (fitted([[1, 2], None, [1, 2]]).n, len(fitted([[1, 2], [1, 2]]).variances)) == (2, 0)
    line = fitted([[0, 0], [2, 2]])
    assert line.variances == pytest.approx([2]) and line.explained == pytest.approx([1])


def test_whole_numbers(spark):
    cases = [
        (None, None), ([], None), ([1.0, None], None), ([float("nan")], None), ([float("inf")], None),
        ([1e30], None), ([0.5, -0.26], [7, 3]),
    ]
    rows = spark.createDataFrame(cases, "v array<double>, expected array<long>")
    assert all(r.found == r.expected for r in rows.select("expected", vectors.whole_numbers(F.col("v"), 4, 5).alias("found")).collect())
    lengths = spark.createDataFrame([([1],), ([1, 2],), ([3, 4],), (None,)], "v array<long>")
    assert vectors.of_usual_length(lengths, "v").count() == 2


def test_neighbours_on_the_curve_touch():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hard_negatives.hilbert_keys(grid, 0, 8)
    order = sorted(range(len(grid)), key=keys.__getitem__)
    assert len(set(keys)) == len(grid)
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def _negatives(rows, is_anchor, positives=5, negatives=3):
    """Every anchor against every row."""
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(np.dot(vector, v)), i, l) for i, l, v in rows if i != anchor)
        for good, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [s for s in scores if s[2] != label and 50 * -good <= 100 * -s[0] <= 95 * -good]
            found |= {(anchor, positive, k + 1, s[1], -good, -s[0]) for k, s in enumerate(window[:negatives])}
    return found


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [(i, int(i % 7 % 4), random.integers(-3, 6, 5).tolist()) for i in range(900)]
    rows += [(900 + i, 1, [5, 5, 5, 5, 5]) for i in range(300)]  # a large group of equal vectors
    rows += [(5000, 9, [-9, -9, -9, -9, -9]), (5010, 9, [1, 1, 1, 1, 1]), (5020, 8, [0, 0, 0, 0, 0])]
    extra = [(None, 1, [1] * 5), (1, None, [1] * 5), (2, 1, None), rows[4], rows[4]]
    table = spark.createDataFrame(rows + extra, "id long, label long, vector array<long>").repartition(4)
    monkeypatch.setattr(hard_negatives, "PACK_BLOCKS", 1)  # several packs, so that results are merged
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    expected = _negatives(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_blocks_out_of_reach_are_not_wanted():
    low, high = np.array([[0.0, 0], [5, 5]]), np.array([[1.0, 1], [6, 6]])
    least, largest = hard_negatives.score_bounds(np.array([[1.0, -1]]), low, high)
    assert least.tolist() == [[-1, -1]] and largest.tolist() == [[1, 1]]


def test_hard_negative_query(spark, odd_dir):
    rows = []
    for r in read_table(spark, odd_dir, "embeddings").dropDuplicates(["vec_id"]).collect():
        if r.label is not None and r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, np.floor(256 * np.array(r.embedding, dtype=np.float64)).astype(np.int64)))
    found = queries.mine_negatives(spark, odd_dir).collect()
    assert {tuple(r) for r in found} == _negatives(rows, lambda i: i % 50 == 0)
