"""Link near-equal embeddings through an index of nearest reference points.

Some vectors serve as pivots, no two of them alike, so that the members of a
large group of near copies share their nearest pivots. Each vector is described by its nearest pivots
in order and entered in their inverted lists. Two vectors that share enough
lists are candidates, and their cosine decides. Equal vectors are one entry.
A long list is cut into blocks whose pairs are separate tasks, and a task
returns sums and a forest of links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from basketry.llm.components import connected_components
from basketry.llm.lineage import cut_lineage

_ENTRY = "entry long, label string, n long, pivot int, lowest int, pivots binary, vector binary"
_FOUND = "entry long, links long, root long"
#: Ids from here on stand for vectors without an id.
_MADE_FROM = 1 << 62


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """Numbers of the ``listed`` nearest pivots of each unit vector, nearest first."""
    near = -(vectors @ pivots.T)
    listed = min(listed, len(pivots))
    some = np.argpartition(near, listed - 1, axis=1)[:, :listed]
    order = np.argsort(np.take_along_axis(near, some, axis=1), axis=1, kind="stable")
    return np.take_along_axis(some, order, axis=1).astype(np.int32)


def spread_pivots(sample: np.ndarray, most: int, cosine: float, listed: int) -> np.ndarray:
    """At most ``most`` of the sampled unit vectors, no two at ``cosine`` or above.

    Those that the sample lists most often come first.
    """
    chosen, free = [], np.ones(len(sample), dtype=bool)
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= sample @ sample[chosen[-1]] < cosine
        free[chosen[-1]] = False
    pivots = sample[chosen]
    times = np.bincount(nearest_pivots(sample, pivots, listed).ravel(), minlength=len(pivots))
    return pivots[np.argsort(-times, kind="stable")]


def link_block(pivot: int, left: pd.DataFrame, right: pd.DataFrame, cosine: float, shared: int):
    """Boolean matrix of the links between two blocks of one pivot's list.

    A pair that shares several lists counts only in the list of its lowest
    common pivot.
    """
    entered = [*left["pivots"], *right["pivots"]]
    lists = np.frombuffer(b"".join(entered), dtype=np.int32).reshape(len(entered), -1)
    names, places = np.unique(lists, return_inverse=True)
    held = np.zeros((len(lists), len(names)), dtype=np.float32)
    np.put_along_axis(held, places.reshape(lists.shape), 1, axis=1)
    shared = min(shared, lists.shape[1])
    a, b = held[: len(left)], held[len(left) :]
    lower = names < pivot
    candidate = (a @ b.T >= shared) & (a[:, lower] @ b[:, lower].T == 0)
    if not candidate.any():
        return candidate
    va, vb = (
        _unit(np.vstack([np.frombuffer(v, dtype=np.float64) for v in side["vector"]]))
        for side in (left, right)
    )
    return candidate & (va @ vb.T >= cosine)


def _forest(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Least id reachable from each row by the links of a symmetric matrix."""
    root, none = ids.copy(), np.iinfo(np.int64).max
    while True:
        new = np.minimum(root, np.where(linked, root, none).min(axis=1))
        if (new == root).all():
            return root
        root = new


def link_near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
    listed: int = 8,
    shared: int = 2,
    most_pivots: int = 4096,
    block: int = 1024,
) -> DataFrame:
    """One row per vector: its id, ``n_links`` and ``component_id``.

    Only vectors with equal, non-null labels and as many dimensions are
    compared, at ``cosine`` or above. ``n_links`` counts the vectors linked
    directly, ``component_id`` is the least id that links can reach. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing. Repeated rows link with each other like other equal vectors; different
    vectors under one id count as one, whose links add up. Vectors without an id
    are compared as well; ``component_id`` is null if no vector of the group
    has an id. Pivots are sampled vectors that
    differ by more than twice the angle of a link: up to one for every 500
    vectors or 64, if that is more, and ``most_pivots`` at most for each number
    of dimensions. Each vector enters the lists of its ``listed`` nearest, and
    pairs that share ``shared`` lists are compared.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(
        values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    )
    sound = F.coalesce(
        finite & F.exists(values, lambda v: v != 0) & F.col(label_col).isNotNull(), F.lit(False)
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(sound, F.col(label_col).cast("string")).alias("label"),
        F.when(sound, values).alias("vector"),
    ).withColumn("key", F.sha2(F.to_json(F.struct("label", "vector")), 256))
    made_id = F.shiftrightunsigned(F.xxhash64("key"), 2).bitwiseOR(F.lit(_MADE_FROM))
    entries = cut_lineage(
        rows.where("vector IS NOT NULL")
        .groupBy("key")
        .agg(
            F.coalesce(F.min("id"), made_id).alias("entry"),
            F.count("*").alias("n"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
    )
    n_entries = entries.count()
    n_pivots = int(min(most_pivots, max(64, n_entries // 500)))
    # more than needed, as near copies among them are left out; the bound on the
    # hash leaves about twice as many to the one task that takes the first
    drawn, steps = 4 * n_pivots, 1 << 40
    order = F.shiftrightunsigned(F.xxhash64("key"), 24)
    likely = entries.where(order <= min(steps, steps * 2 * drawn // max(n_entries, 1)))
    sample = likely.orderBy(order, "key").limit(drawn).select("vector")
    sampled = sample.toArrow()["vector"].combine_chunks()
    sizes = pc.list_value_length(sampled).to_numpy(zero_copy_only=False)
    apart = 2 * cosine**2 - 1  # the cosine of twice the angle
    by_size: dict[int, np.ndarray] = {}
    for size in np.unique(sizes).tolist():
        values = sampled.filter(pa.array(sizes == size)).flatten().to_numpy().reshape(-1, size)
        by_size[size] = spread_pivots(_unit(values), n_pivots, apart, listed)
    pivots = vectors.sparkSession.sparkContext.broadcast(by_size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for size, part in frame.groupby(frame["vector"].map(len)):
                values = np.vstack(part["vector"])
                if size in pivots.value:
                    lists = nearest_pivots(_unit(values), pivots.value[size], listed)
                else:  # a rare size without a pivot of its own: one list for all
                    lists = np.zeros((len(part), 1), dtype=np.int32)
                times = lists.shape[1]
                out = pd.DataFrame(
                    {
                        "entry": np.repeat(part["entry"].to_numpy(), times),
                        "label": np.repeat(part["label"].to_numpy() + f" {size}", times),
                        "n": np.repeat(part["n"].to_numpy(), times),
                        "pivot": lists.ravel(),
                        "lowest": np.repeat(lists.min(axis=1), times),
                        "pivots": [r.tobytes() for r in lists for _ in range(times)],
                        "vector": [v.tobytes() for v in values for _ in range(times)],
                    }
                )
                yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    index = cut_lineage(entries.select("entry", "label", "n", "vector").mapInArrow(describe, _ENTRY))
    # Entries of a list with the same lowest pivot meet in that pivot's list. Of a
    # long list, the most frequent such part is not compared with itself again.
    lists = (
        index.groupBy("label", "pivot", "lowest")
        .count()
        .groupBy("label", "pivot")
        .agg(F.sum("count").alias("all"), F.max(F.struct("count", "lowest")).alias("most"))
        .where("all > 1")
        .withColumn("met", F.when((F.col("all") > block) & (F.col("most.lowest") < F.col("pivot")), F.col("most.lowest")))
        .withColumn("n_met", F.when(F.col("met").isNotNull(), F.col("most.count")).otherwise(0))
        .select(
            "label", "pivot", "met",
            F.ceil(F.col("n_met") / block).cast("int").alias("met_blocks"),
            F.ceil((F.col("all") - F.col("n_met")) / block).cast("int").alias("blocks"),
        )
    )
    has_met = F.coalesce(F.col("lowest") == F.col("met"), F.lit(False))
    own = F.when(has_met, F.expr("pmod(xxhash64(entry), greatest(met_blocks, 1))")).otherwise(
        F.col("met_blocks") + F.expr("pmod(xxhash64(entry), greatest(blocks, 1))")
    )
    tiles = (
        index.join(lists, ["label", "pivot"])
        .where("blocks > 0")
        .withColumn("own", own.cast("int"))
        .withColumn("start", F.when(has_met, F.col("met_blocks")).otherwise(0))
        .withColumn("other", F.explode(F.expr("sequence(start, met_blocks + blocks - 1)")))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        pivot, same = int(tile["pivot"].iloc[0]), tile["low"].iloc[0] == tile["high"].iloc[0]
        first = (tile["own"] == tile["low"]).to_numpy()
        left, right = tile[first], tile if same else tile[~first]
        if not len(left) or not len(right):
            return pd.DataFrame({"entry": [], "links": [], "root": []}, dtype="int64")
        linked = link_block(pivot, left, right, cosine, shared)
        if same:
            np.fill_diagonal(linked, False)
            both, all_links = tile, linked
        else:
            both = pd.concat([left, right])
            k = len(left)
            all_links = np.zeros((len(both), len(both)), dtype=bool)
            all_links[:k, k:], all_links[k:, :k] = linked, linked.T
        ids = both["entry"].to_numpy()
        found = pd.DataFrame(
            {"entry": ids, "links": all_links @ both["n"].to_numpy(), "root": _forest(ids, all_links)}
        )
        return found[found["links"] > 0]

    found = cut_lineage(tiles.groupBy("label", "pivot", "low", "high").applyInPandas(link, _FOUND))
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("entry").alias("a"), F.col("root").alias("b")))
    of_entry = (
        entries.select("key", "entry", "n")
        .join(links, "entry", "left")
        .join(components.withColumnRenamed("id", "entry"), "entry", "left")
    )
    least = F.coalesce("component", "entry")
    return rows.join(of_entry, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.when(least.isNull(), F.col("id")).when(least < _MADE_FROM, least).alias("component_id"),
    )
