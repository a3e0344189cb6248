"""Find near-equal texts by probability MinHash over weighted word shingles.

Every distinct run of five words is an element whose weight grows with its
count. An element sends arrivals of a Poisson process with that rate to random
registers, each of which keeps its first arrival; elements stop once they can
no longer come first. Two texts agree in a register with the probability
Jaccard similarity of their weights. Registers are banded into buckets, and
texts of a bucket are compared by their shingle sets.

Equal texts are one entry. In each bucket every entry is first compared with
one leader, which joins most copies without listing their pairs. Entries of a
bucket that remain in different groups are compared with each other, a pair of
blocks at a time, and only links that join groups are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from basketry.llm.components import connected_components
from basketry.llm.lineage import cut_lineage

REGISTERS = 64
BAND = 4  # registers a band: 16 bands find a pair at 0.8 with 99.98 %
#: Members of a bucket, and shingles in them, that are compared together.
_BLOCK = 256
_BLOCK_SHINGLES = 4_000_000
#: Ids from here on stand for documents without an id.
MADE_FROM = 1 << 62
_SKETCH = "entry long, digest binary, shingles array<int>, signature array<int>"
_SLICE = 256  # texts sketched together
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, dtype=np.uint64), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that any bits of the result are random."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of the lower-cased text, in order."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]]) if len(data) else np.empty(0, int)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    places = np.arange(len(data))
    places -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    letters = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * _POWERS[places & (len(_POWERS) - 1)], np.uint64(0))
    return _mix(np.add.reduceat(letters, starts))


def shingle_counts(hashes: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of words, in order of their hash, and their counts.

    A text with fewer words is one run; one without a word has none.
    """
    size = min(words, len(hashes))
    last = len(hashes) - size + 1
    runs = sum(hashes[k : last + k] * np.uint64(2 * k + 3) for k in range(1, size)) + hashes[:last]
    return np.unique(_mix(runs), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The element that comes first in every register, a row for each text.

    Texts are given as elements and weights, at least one each. All texts'
    arrivals are drawn together; an element stops once its next arrival is
    later than the first ones in all of its text's registers.
    """
    row = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    elements = np.concatenate([t[0] for t in texts])
    weights = np.concatenate([t[1] for t in texts])
    first = np.full((len(texts), REGISTERS), np.inf)
    holder = np.zeros(first.shape, dtype=np.uint64)
    times = np.zeros(len(elements))
    step = np.zeros(1, dtype=np.uint64)
    while len(elements):
        step += np.uint64(1)
        drawn = _mix(elements ^ _mix(step * _GOLDEN))
        times = times - np.log(((drawn >> np.uint64(11)) + 1.0) / 2.0**53) / weights
        slot = row * REGISTERS + (drawn & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first.reshape(-1), slot, times)
        won = times == first.reshape(-1)[slot]
        holder.reshape(-1)[slot[won]] = elements[won]
        going = times < first.max(axis=1)[row]
        row, elements, weights, times = row[going], elements[going], weights[going], times[going]
    return (holder >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["entry", "digest", "shingles"], [pa.int64(), pa.binary(), pa.list_(pa.int32())]
    for whole in batches:
        for at in range(0, len(whole), _SLICE):
            batch = whole.slice(at, _SLICE)
            rows, runs = [], []
            for entry, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_py() or "")
                if len(words):
                    elements, counts = shingle_counts(words)
                    short = (elements >> np.uint64(32)).astype(np.uint32)
                    short = short[np.r_[True, short[1:] != short[:-1]]]
                    rows.append((entry, hashlib.md5(words.tobytes()).digest(), short.view(np.int32)))
                    runs.append((elements, 1 + np.log(counts)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                registers = pa.FixedSizeListArray.from_arrays(signatures(runs).reshape(-1), REGISTERS)
                columns.append(registers.cast(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [*names, "signature"])


def _alike(left: str, right: str, similarity: float) -> Column:
    """Whether two sets have a Jaccard similarity of at least ``similarity``."""
    n, m = F.size(left), F.size(right)
    both = F.size(F.array_intersect(left, right))
    # sets of too different sizes cannot be similar
    return (F.least(n, m) >= similarity * F.greatest(n, m)) & (both >= similarity * (n + m - both))


def _linked_to_leaders(members: DataFrame, entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of an entry and the leader of one of its buckets that are similar enough."""
    pairs = members.where("entry <> leader").select(F.col("entry").alias("a"), F.col("leader").alias("b"))
    sets = entries.select("entry", "shingles")
    return cut_lineage(
        pairs.distinct()
        .join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(_alike("left", "right", similarity))
        .select("a", "b")
    )


def _blocks_to_compare(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, dealt to pairs of blocks.

    Leaders are left out, as all members have been compared with them. A large
    bucket is cut into blocks, and each member goes to every pair of blocks
    (``low``, ``high``) that its own ``block`` is part of.
    """
    groups = connected_components(links).toDF("entry", "grouped")
    placed = (
        members.where("entry <> leader")
        .join(groups, "entry", "left")
        .withColumn("grouped", F.coalesce("grouped", "entry"))
    )
    blocks = F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("size") / _BLOCK_SHINGLES))
    mixed = placed.groupBy("bucket").agg(
        F.min("grouped").alias("least"), F.max("grouped").alias("most"), blocks.alias("blocks")
    )
    return (
        placed.join(mixed.where("least < most"), "bucket")
        .withColumn("block", F.expr("pmod(xxhash64(entry), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            "bucket", "band", "entry", "grouped", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )


def links_between_groups(rows: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """Links that join the groups in a pair of blocks, without those that add nothing.

    All members are compared by their shingles. A pair that shares several
    buckets is compared in the first.
    """
    entry, grouped, block = (rows[c].to_numpy().copy() for c in ("entry", "grouped", "block"))
    signature = rows["signature"].combine_chunks().flatten().to_numpy().reshape(-1, REGISTERS)
    shingles = rows["shingles"].combine_chunks()
    size = shingles.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    names, places = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    held = np.zeros(len(names), dtype=np.int32)
    earlier = rows["band"][0].as_py() * BAND
    one_block = rows["low"][0] == rows["high"][0]
    links = []
    for i in range(len(entry) - 1):
        likely = grouped[i + 1 :] != grouped[i]
        likely &= np.minimum(size[i + 1 :], size[i]) >= similarity * np.maximum(size[i + 1 :], size[i])
        likely &= one_block | (block[i + 1 :] != block[i])
        found = np.flatnonzero(likely) + i + 1
        same = signature[found, :earlier] == signature[i, :earlier]
        found = found[~same.reshape(len(found), earlier // BAND, BAND).all(axis=2).any(axis=1)]
        if not len(found):
            continue
        own = places[starts[i] : ends[i]]
        held[own] = 1
        both = np.add.reduceat(held[places[ends[i] :]], starts[i + 1 :] - ends[i])[found - i - 1]
        held[own] = 0
        for j in found[both >= similarity * (size[i] + size[found] - both)]:
            if grouped[j] != grouped[i]:
                links.append((entry[i], entry[j]))
                grouped[grouped == grouped[j]] = grouped[i]
    return links


def text_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The document's id or, if it has none, one made from its text.

    Made ids are above 2^62, so that a copy with an id of its own goes first.
    """
    made = F.shiftrightunsigned(F.xxhash64(F.col(text_col).cast("string")), 2).bitwiseOR(F.lit(MADE_FROM))
    return F.coalesce(F.col(id_col).cast("long"), made)


def group_near_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One row per document: its id and ``component_id``, the least id of its group.

    A group holds the documents that links reach, where a link joins equal
    texts (but for case and white space) or texts whose sets of five-word
    shingles have a Jaccard similarity of at least ``similarity``. Null texts
    and texts without a word are groups of their own. Rows may be repeated,
    but an id stands for one text. A null id has a null group: give such
    documents a ``text_key``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("entry"), F.col(text_col).cast("string"))
    sketches = cut_lineage(
        rows.where("entry IS NOT NULL")
        .mapInArrow(_sketch, _SKETCH)
        .withColumn("row", F.monotonically_increasing_id())
    )
    # one row stands for all rows with equal texts
    equal = sketches.groupBy("digest").agg(F.min("entry").alias("least"), F.min("row").alias("row"))
    bands = [
        F.xxhash64(F.lit(b), F.slice("signature", b * BAND + 1, BAND)) for b in range(REGISTERS // BAND)
    ]
    members = (
        sketches.select("row", "signature", F.size("shingles").alias("size"))
        .join(equal.select("row", F.col("least").alias("entry")), "row")
        .select("row", "entry", "size", F.posexplode(F.array(*bands)).alias("band", "bucket"))
    )
    leaders = members.groupBy("bucket").agg(F.min("entry").alias("leader"), F.count("*").alias("n"))
    members = cut_lineage(members.join(leaders.where("n > 1").drop("n"), "bucket"))
    # from here on only entries that share a bucket matter
    entries = cut_lineage(
        sketches.select("row", "shingles", "signature")
        .join(members.select("row", "entry").distinct(), "row")
        .select("entry", "shingles", "signature")
    )
    links = _linked_to_leaders(members, entries, similarity)

    def compare(rows: pa.Table) -> pa.Table:
        found = np.array(links_between_groups(rows, similarity), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    blocks = _blocks_to_compare(members, links).join(entries, "entry")
    more = blocks.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")

    final = connected_components(links.unionByName(more)).toDF("least", "component")
    of_text = equal.join(final, "least", "left").select(
        "digest", F.coalesce("component", "least").alias("component")
    )
    found = (
        sketches.select("entry", "digest")
        .join(of_text, "digest")
        .groupBy("entry")
        .agg(F.min("component").alias("component"))
    )
    return (
        docs.select(F.col(id_col))
        .join(found, F.col(id_col) == F.col("entry"), "left")
        .select(id_col, F.coalesce("component", F.col(id_col).cast("long")).alias("component_id"))
    )
