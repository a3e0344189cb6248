"""Mix sources to target weights by a low-discrepancy schedule.

The schedule has a power of two of equal slots. Slot ``i`` looks up the
van der Corput point of ``i`` (its bits in reverse order) in the cumulative
targets of the sources, so any stretch of the schedule holds every source close
to its share. The documents of a source are shuffled by a hash and laid end to
end, as often as the target asks, and cut into blocks of equal words; the k-th
slot of a source takes its k-th block. Nothing is random: another run over the
same rows gives the same mix.

All steps are DataFrame expressions. Ranks and running sums go through buckets,
so a source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from basketry.llm.lineage import cut_lineage
from basketry.operators.ranking import running_total

#: Most times that a source is repeated to reach its target.
MOST_REPEATS = 3
#: Words of a block, at most; a block has more than half of it.
BLOCK_WORDS = 4096
#: Documents summed up in one task, about.
_BUCKET_ROWS = 1 << 12
#: Slots of one source that one task writes down.
_CHUNK_SLOTS = 1 << 16
#: Largest table of sources that is sent to every task.
_BROADCAST_BYTES = 1 << 26

_WHITE = " \t\n\x0b\f\r"


def count_words(text: Column) -> Column:
    """Runs of characters other than blank, tab and line ends; null has none.

    Each word and the white space after it become one character.
    """
    marks = F.regexp_replace(F.ltrim(text, F.lit(_WHITE)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words to take from each source, to one row per source.

    ``sources`` has ``source_size`` (long) and ``weight`` (above 0). The targets
    share the sum of all sizes by weight. One that would exceed ``repeats`` times
    its source stops there, and the others share the rest by weight: in order of
    limit over weight, sources stop until the share of all later ones is lower.
    """
    limit = F.col("source_size") * repeats
    # One row per source: the order over all of them is small.
    order = Window.orderBy(limit / F.col("weight"), "weight", "source_size")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    shared = sources.withColumn("_level", left / F.sum("weight").over(later))
    stops = limit <= F.col("_level") * F.col("weight")
    # The first source that does not stop has the level of all later ones; theirs is lower.
    level = F.max(F.when(~stops, F.col("_level"))).over(everything)
    target = F.when(stops, limit.cast("double")).otherwise(level * F.col("weight"))
    return shared.select(*sources.columns, target.alias("target"))


def _schedule(sources: DataFrame, words: int, block_words: int) -> DataFrame:
    """Slots of every source: ``source_id``, ``slot`` and ``block`` (its rank).

    A source with words but no point of its own shares the next one.
    """
    bits = max(0, math.ceil(math.log2(max(1.0, words / block_words))))
    points = 1 << bits
    through = F.sum("words").over(Window.orderBy("source_id"))
    ends = sources.where("words > 0").select("source_id", (through - F.col("words")).alias("from"), through.alias("to"))
    first, last = (F.ceil(F.col(c) / F.lit(float(words)) * points) for c in ("from", "to"))
    first = F.least(first, F.lit(points - 1))
    ends = ends.select("source_id", first.alias("first"), F.greatest(first, last - 1).alias("last"))
    chunk = F.explode(F.sequence(F.floor(F.col("first") / _CHUNK_SLOTS), F.floor(F.col("last") / _CHUNK_SLOTS)))
    chunks = ends.select("*", chunk.alias("chunk")).repartition("source_id", "chunk")
    start = F.col("chunk") * _CHUNK_SLOTS
    point = F.explode(
        F.sequence(F.greatest("first", start), F.least(F.col("last"), start + F.lit(_CHUNK_SLOTS - 1)))
    )
    slots = chunks.select("source_id", point.alias("point"))
    reverse = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10) if bits else F.lit(0)
    slots = slots.select("source_id", reverse.cast("long").alias("slot"), F.lit(1).alias("one"))
    ranked = running_total(slots, ["source_id"], "slot", "one", "rank", _CHUNK_SLOTS)
    return ranked.select("source_id", "slot", (F.col("rank") - 1).alias("block"))


def mix_sources(
    docs: DataFrame,
    doc_id: Column,
    source: Column,
    text: Column,
    weights: list[float],
    repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Take words from the documents of every source up to its target.

    Sources in order of their code points, null last, weigh ``weights``,
    repeating. Returns, for each piece of a document in the mix, ``doc_id``,
    ``source``, ``size`` (words of the document), ``source_size``, ``target``,
    ``row`` (a number of the document's row), ``slot`` (place in the mix),
    ``start`` (its first word in the document) and ``words``. A document that the
    mix leaves out has one row with a null slot and no words. Words taken from
    a source equal its target but for rounding, and none is taken more than
    ``repeats`` times.

    Null texts have no words. Null and repeated ids are rows like others, and
    equal rows are interchangeable. Other columns of ``docs`` are not read.
    """
    seed = F.xxhash64(doc_id, text)
    sizes = cut_lineage(
        docs.select(doc_id.alias("doc_id"), source.alias("source"), count_words(text).alias("size"), seed.alias("seed"))
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_id") % len(weights) + 1)
    sources = totals.withColumn("source_id", number).withColumn("weight", weight)
    sources = cut_lineage(
        source_targets(sources, repeats).withColumn("words", F.round("target").cast("long"))
    )
    words, rows, size = (n or 0 for n in sources.agg(F.sum("words"), F.sum("docs"), F.sum(F.octet_length("source") + 64)).first())

    def per_source(rows: DataFrame) -> DataFrame:
        """Sent to every task if small; Spark splits the rows of large sources otherwise."""
        return F.broadcast(rows) if size <= _BROADCAST_BYTES else rows

    # Lay the shuffled documents of each source end to end.
    known = per_source(
        sources.select(F.col("source").alias("_source"), "source_id", "source_size", "target", "words")
    )
    placed = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    buckets = 1 << max(0, math.ceil(math.log2(max(1.0, rows / _BUCKET_ROWS))))
    placed = placed.withColumn("bucket", F.pmod("seed", F.lit(buckets)))
    per_bucket = placed.groupBy("source_id", "bucket").agg(F.sum("size").alias("in_bucket"))
    before = Window.partitionBy("source_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "source_id", "bucket", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source_id", "bucket").orderBy("seed", "doc_id", "size")
    through = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = cut_lineage(
        placed.join(offsets, ["source_id", "bucket"]).select(
            *["doc_id", "source", "size", "source_size", "target", "source_id", "words"],
            F.struct("source_id", "bucket", F.row_number().over(inside).alias("place")).alias("row"),
            (F.col("offset") + through - F.col("size")).alias("at"),
        )
    )

    # Cut every repetition of a document at the ends of the source's blocks.
    schedule = cut_lineage(_schedule(sources, words, block_words))
    slots = schedule.groupBy("source_id").agg(F.count("*").alias("slots"))
    length = F.ceil(F.col("words") / F.col("slots")).alias("length")
    lengths = per_source(sources.join(slots, "source_id").select("source_id", length))
    turn = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    turns = placed.where("size > 0").join(lengths, "source_id").withColumn("turn", turn)
    start = F.col("turn") * F.col("source_size") + F.col("at")
    turns = turns.select("*", start.alias("from"), F.least(start + F.col("size"), F.col("words")).alias("to"))
    block = F.explode(F.sequence(F.expr("from div length"), F.expr("(to - 1) div length")))
    pieces = turns.where(F.col("from") < F.col("to")).select("*", block.alias("block"))
    begin = F.greatest(F.col("from"), F.col("block") * F.col("length"))
    end = F.least(F.col("to"), (F.col("block") + 1) * F.col("length"))
    columns = ["doc_id", "source", "size", "source_size", "target", "row"]
    taken = pieces.join(schedule, ["source_id", "block"]).select(
        *columns, "slot", (begin - F.col("from")).alias("start"), (end - begin).alias("words")
    )
    none = F.lit(0).cast("long")
    left_out = placed.where((F.col("size") == 0) | (F.col("at") >= F.col("words"))).select(
        *columns, F.lit(None).cast("long").alias("slot"), none.alias("start"), none.alias("words")
    )
    return taken.unionByName(left_out)
