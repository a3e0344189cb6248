"""Mine hard negatives from blocks of vectors that lie on a Hilbert curve.

The candidates are sorted by label and by their place on a Hilbert curve and
written as Parquet, one block of neighbours per row, with a zone map: the least
and largest entry of each dimension and the labels inside. For an anchor,
interval arithmetic over a zone map bounds the scores that a block can give, and
the anchor's windows of wanted scores decide whether the block must be read.

Groups of anchors meet packs of blocks, each pair in a task of its own. A task
keeps the best few candidates per window only, and the best over all packs win.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from basketry.llm.lineage import cut_lineage
from basketry.llm.vectors import as_matrix
from basketry.session import work_root
from basketry.sources import fs

#: Vectors of a block: their entries number about this many.
BLOCK_ENTRIES = 1 << 17
#: Blocks that one task reads for a group of anchors, at most.
PACK_BLOCKS = 64
#: Anchors of a group, at most.
GROUP_ANCHORS = 8192
#: Steps per dimension on the curve, as a power of two.
_CURVE_BITS = 3
#: Candidates scored at a time.
_SLICE = 256

_BLOCK = (
    "label_from long, label_to long, low array<long>, high array<long>, "
    "ids array<long>, labels array<long>, vectors array<long>"
)
_FOUND = "anchor long, window long, score long, id long"


def hilbert_keys(vectors: np.ndarray, low: float, high: float, bits: int = _CURVE_BITS) -> list[bytes]:
    """Place of each vector on a Hilbert curve through [low, high] in all dimensions.

    The keys sort as bytes. Entries are cut into 2^bits steps. From the top bit
    down, each dimension either mirrors the lower bits of the first one or swaps
    them with its own; a Gray code over all dimensions then gives the place.
    """
    steps = 1 << bits
    x = ((vectors - low) / max(high - low, 1) * steps).astype(np.int64).clip(0, steps - 1)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for d in range(x.shape[1]):
            mirrored = (x[:, d] >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[:, 0] ^ x[:, d]) & lower)
            x[:, 0] ^= np.where(mirrored, lower, swap)
            x[:, d] ^= swap
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)], axis=1).reshape(len(x), -1)
    place = np.bitwise_xor.accumulate(planes, axis=1).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(place, axis=1)]


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each anchor with a vector of each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _on_curve(rows: DataFrame) -> Column:
    ends = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (float(e or 0) for e in ends)

    @arrow_udf("binary")
    def place(vector: pa.Array) -> pa.Array:
        return pa.array(hilbert_keys(as_matrix(vector), low, high), pa.binary())

    return place("vector")


def _block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row that holds neighbouring vectors and their zone map."""
    table = pa.Table.from_batches(rows)
    vectors = as_matrix(table["vector"].combine_chunks())
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    lists = {
        "low": vectors.min(axis=0),
        "high": vectors.max(axis=0),
        "ids": ids,
        "labels": labels,
        "vectors": vectors.ravel(),
    }
    columns = {"label_from": pa.array([labels.min()]), "label_to": pa.array([labels.max()])}
    columns |= {name: pa.array([values], pa.list_(pa.int64())) for name, values in lists.items()}
    return pa.RecordBatch.from_pydict(columns)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of a partition into blocks."""
    rows, size = [], 0
    for batch in batches:
        while len(batch):
            full = max(1, BLOCK_ENTRIES // len(batch["vector"][0]))
            rows.append(batch.slice(0, full - size))
            size += len(rows[-1])
            batch = batch.slice(len(rows[-1]))
            if size == full:
                yield _block(rows)
                rows, size = [], 0
    if rows:
        yield _block(rows)


def write_blocks(vectors: DataFrame, path: str) -> DataFrame:
    """Write ``id``, ``label`` and ``vector``, sorted by label and curve, as Parquet blocks."""
    rows = vectors.select("id", "label", "vector", _on_curve(vectors).alias("place"))
    order = ["label", "place", "id"]
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut, _BLOCK)
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


class _Search:
    """The best candidates so far for every window of a group of anchors."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int):
        self.same_label, self.most = same_label, most
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = as_matrix(anchors["vector"].combine_chunks()).astype(np.float64)
        windows = anchors["windows"].combine_chunks()
        self.owner = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy())
        self.window, self.low, self.high = (c.to_numpy() for c in windows.flatten().flatten())
        self.scores = np.full((len(self.owner), most), -np.inf)
        self.found = np.zeros((len(self.owner), most), dtype=np.int64)

    def wanted(self, low, high, label_from, label_to) -> np.ndarray:
        """Which windows (rows) can gain a candidate from which blocks (columns)."""
        least, largest = score_bounds(self.vectors, low, high)
        label = self.labels[:, None]
        if self.same_label:
            may = (label_from <= label) & (label <= label_to)
        else:
            may = (label_from != label) | (label_to != label)
        floor = np.maximum(self.low, self.scores[:, -1])[:, None]
        return may[self.owner] & (largest[self.owner] >= floor) & (least[self.owner] <= self.high[:, None])

    def read(self, windows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score some candidates for the given windows and keep the best."""
        anchors, at = np.unique(self.owner[windows], return_inverse=True)
        scores = self.vectors[anchors] @ vectors.T
        usable = (self.labels[anchors, None] == labels) == self.same_label
        scores[~usable | (self.ids[anchors, None] == ids)] = np.nan
        scores = scores[at]
        floor = np.maximum(self.low, self.scores[:, -1])[windows, None]
        row, column = np.nonzero((scores >= floor) & (scores <= self.high[windows, None]))
        if not len(row):
            return
        gained = windows[np.unique(row)]
        window = np.r_[np.repeat(gained, self.most), windows[row]]
        score = np.r_[self.scores[gained].ravel(), scores[row, column]]
        found = np.r_[self.found[gained].ravel(), ids[column]]
        order = np.lexsort((found, -score, window))
        window, score, found = window[order], score[order], found[order]
        place = np.arange(len(window))
        rank = place - np.maximum.accumulate(np.where(np.r_[True, window[1:] != window[:-1]], place, 0))
        best = rank < self.most
        self.scores[window[best], rank[best]] = score[best]
        self.found[window[best], rank[best]] = found[best]

    def result(self) -> pa.Table:
        window, rank = np.nonzero(self.scores > -np.inf)
        columns = [
            self.ids[self.owner[window]], self.window[window],
            self.scores[window, rank].astype(np.int64), self.found[window, rank],
        ]
        return pa.table(columns, ["anchor", "window", "score", "id"])


def _zones(blocks: pa.Table):
    low, high = (as_matrix(blocks[c].combine_chunks()).astype(np.float64) for c in ("low", "high"))
    return low, high, blocks["label_from"].to_numpy(), blocks["label_to"].to_numpy()


def search_blocks(anchors: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best candidates for every window of every anchor.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, an array of
    (window, low, high) with the scores wanted, ends included. Candidates have the
    anchor's label or another one, and never its id. Returns ``anchor``,
    ``window``, ``score``, ``id`` and ``rank`` from 1; equal scores go by id.
    """
    spark = anchors.sparkSession
    packs = max(1, math.ceil(blocks.count() / PACK_BLOCKS))
    rows = anchors.count()
    tasks = spark.sparkContext.defaultParallelism
    groups = max(1, math.ceil(rows / GROUP_ANCHORS), min(tasks // packs, math.ceil(rows / _SLICE)))
    # anchors of one label share groups, as they need the same blocks
    near = anchors.repartitionByRange(groups, "label", "id").withColumn("group", F.spark_partition_id())
    near = cut_lineage(near)
    key = ["group", "pack"]
    blocks = blocks.withColumn("pack", F.pmod(F.xxhash64("block"), F.lit(packs)).cast("int"))
    spread = near.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    zones = blocks.select("block", "pack", "label_from", "label_to", "low", "high")
    zones = zones.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def choose(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        if not (len(anchors) and len(zones)):
            return zones.select(["group", "block"]).slice(0, 0)
        needed = _Search(anchors, same_label, most).wanted(*_zones(zones)).any(axis=0)
        return zones.select(["group", "block"]).filter(pa.array(needed))

    def search(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(anchors):
            return pa.table([pa.array([], pa.int64())] * 4, ["anchor", "window", "score", "id"])
        state = _Search(anchors, same_label, most)
        for i in range(len(blocks)):
            block = blocks.slice(i, 1)
            windows = np.flatnonzero(state.wanted(*_zones(block)))
            if not len(windows):
                continue
            ids, labels, vectors = (block[c].combine_chunks().flatten().to_numpy() for c in ("ids", "labels", "vectors"))
            vectors = vectors.reshape(len(ids), -1).astype(np.float64)
            for at in range(0, len(ids), _SLICE):
                part = slice(at, at + _SLICE)
                state.read(windows, ids[part], labels[part], vectors[part])
        return state.result()

    chosen = spread.groupBy(*key).cogroup(zones.groupBy(*key)).applyInArrow(choose, "group int, block long")
    read = blocks.join(chosen, "block")
    found = spread.groupBy(*key).cogroup(read.groupBy(*key)).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    from_percent: int = 50,
    to_percent: int = 95,
) -> DataFrame:
    """Vectors of other labels that score almost as high as an anchor's positives.

    ``vectors`` has ``id`` and ``label`` (long) and ``vector`` (array of whole
    numbers, equally long); ``anchors`` is a condition on them. Scores are inner
    products, exact up to 2^53; higher ones come first, then smaller ids. The
    positives of an anchor are the first rows of its label. For each, the first
    rows of other labels that score ``from_percent`` to ``to_percent`` of it are
    its negatives. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns take no part. Of rows with the
    same id one counts, that of the least label and vector.
    """
    spark = vectors.sparkSession
    rows = vectors.where("id is not null and label is not null and vector is not null")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    folder = f"{work_root(spark)}/blocks-{uuid.uuid4().hex}"
    try:
        blocks = write_blocks(rows, folder)
        chosen = rows.where(anchors)
        anything = F.array(F.struct(F.lit(0).cast("long").alias("window"), *_ends(F.lit(-(2**62)), F.lit(2**62))))
        best = search_blocks(chosen.withColumn("windows", anything), blocks, same_label=True, most=positives)
        best = cut_lineage(best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")))
        score = F.col("positive_score")
        window = F.struct(
            F.col("positive").alias("window"),
            *_ends(F.expr(f"({from_percent} * positive_score + 99) div 100"), F.expr(f"{to_percent} * positive_score div 100")),
        )
        # a positive below zero leaves no room between its two limits
        windows = best.where(score >= 0).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows"))
        found = search_blocks(chosen.join(windows, "id"), blocks, same_label=False, most=negatives)
        found = found.withColumnsRenamed({"window": "positive", "id": "negative_id", "score": "negative_score"})
        return cut_lineage(
            found.join(best, ["anchor", "positive"]).select(
                F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                "negative_id", "positive_score", "negative_score",
            )
        )
    finally:
        fs.remove_own(spark, folder)


def _ends(low: Column, high: Column) -> list[Column]:
    return [low.cast("double").alias("low"), high.cast("double").alias("high")]
