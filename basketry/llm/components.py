"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.llm.lineage import cut_lineage


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each id's neighbours to the least id among them and itself.

    ``larger_only`` moves the neighbours above the id, otherwise those below.
    Minima are summed up before they are joined, so a hub is no single task.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger_only else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.where("b > a") if larger_only else around
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked id (``id``) with the least id it can reach (``component``).

    ``edges`` has the long columns ``a`` and ``b``. Ids without a link to
    another id are left out. Alternates two steps that turn each neighbourhood
    into a star around its least id, until nothing changes; the number of
    rounds grows with the logarithm of the longest path.
    """
    edges = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = cut_lineage(_to_least(_to_least(edges, larger_only=True), larger_only=False))
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return ends.unionByName(roots)
