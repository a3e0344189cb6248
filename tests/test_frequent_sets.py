"""Frequent sets of categories against a plain count of every set."""

from __future__ import annotations

from itertools import combinations

from basketry.operators.insights import frequent_sets


def test_frequent_sets_equal_a_count_of_every_set(spark):
    rows = [[1, 2, 3, 50], [1, 2, 3], [2, 3, 50], [1, 50], [7], [1, 2, 3, 50]]
    counts = {}
    for row in rows:
        for size in range(1, 5):
            for found in combinations(row, size):
                bits = sum(1 << c for c in found)
                counts[bits] = counts.get(bits, 0) + 1
    baskets = spark.createDataFrame([(r,) for r in rows], "categorias array<int>")
    got = {r.bits: r.n_set for r in frequent_sets(baskets, 2).collect()}
    assert got == {bits: n for bits, n in counts.items() if n >= 2}
    assert frequent_sets(baskets, 7).count() == 0
