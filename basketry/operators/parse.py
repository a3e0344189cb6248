"""Lenient batch parsing of store-file lines into typed tickets.

A store file line reads ``date|store|client|item item ...``. The batch build
keeps every line it can read and sets the others aside with a reason:

* blank lines (after stripping white space) are skipped silently;
* fewer than four ``|`` fields -> ``few_fields``; fields past the fourth are
  ignored;
* the date must be ``YYYY-M-D`` forming a real date -> ``bad_date``;
* the store must be a signed integer fitting INT -> ``bad_store``;
* the client must be a signed integer fitting BIGINT -> ``bad_client``.

Items are the white-space tokens of field four made only of decimal digits
(any script) that fit BIGINT; other tokens are ignored. A ticket is one line,
identified by ``source_file:line_no``; identical lines on two positions are
two tickets, while a row loaded twice (same file and position) counts once.

Scale notes: stored lines stay where they are read. Sets of line numbers, a few
bytes for every sixteen lines, tell where copies lie, and only the lines there
are shuffled to remove them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import text
from basketry.operators.joins import row_count_at_most

TICKET_KEY = ["source_file", "line_no"]

# Blocks of lines with copies that are sent to every executor at most.
MAX_COPIED_BLOCKS = 2_000_000


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); copies of a row are identical.

    Hash-partitions by the ticket key first and then keeps one value per key
    inside each partition, so the result carries a partitioning on
    (source_file, line_no) that later per-ticket groupings reuse. The value
    comes out of an aggregate on purpose: filters on the parsed line then
    stay after the shuffle, where the work is spread over all partitions,
    instead of being pushed into the scan and parsed twice.
    """
    return raw.repartition(*TICKET_KEY).groupBy(*TICKET_KEY).agg(F.max("value").alias("value"))


def copied_blocks(raw: DataFrame) -> DataFrame:
    """Blocks of sixteen successive lines of a file that hold a line number twice.

    A block's line numbers are united as the bits of one number, which tasks do
    before the shuffle; copies are rows beyond the number of bits.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 15 as int))")
    return (
        raw.groupBy(F.col("source_file").alias("_file"), F.shiftright("line_no", 4).alias("_block"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_bits"))
        .where(F.col("_rows") > F.coalesce(F.bit_count("_bits"), F.lit(0)))
        .select("_file", "_block")
    )


def dedupe_stored_lines(raw: DataFrame, max_blocks: int = MAX_COPIED_BLOCKS) -> DataFrame:
    """The rows of :func:`dedupe_lines` without moving lines that have no copies near them.

    For stored tables, as the line numbers are read before the lines. A table that is
    read in fewer parts than there are cores is small, and is dealt out to all of them.
    """
    lines = raw.select(*TICKET_KEY, "value")
    if lines.rdd.getNumPartitions() < lines.sparkSession.sparkContext.defaultParallelism:
        return dedupe_lines(lines)
    blocks = copied_blocks(lines)
    if not row_count_at_most(blocks, max_blocks):
        return dedupe_lines(lines)
    near_copies = F.col("source_file").eqNullSafe(F.col("_file")) & F.shiftright("line_no", 4).eqNullSafe(F.col("_block"))
    alone = lines.join(F.broadcast(blocks), near_copies, "left_anti")
    return alone.unionByName(dedupe_lines(lines.join(F.broadcast(blocks), near_copies, "left_semi")))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Parse every non-blank distinct line; see :func:`classify_distinct_lines`."""
    return classify_distinct_lines(dedupe_lines(raw))


def classify_distinct_lines(distinct: DataFrame) -> DataFrame:
    """Parse every non-blank line and name the first failing check.

    Returns source_file, line_no, value, fecha, id_tienda, id_cliente,
    _items (the text of the item field, digits in ASCII) and motivo (NULL when
    the line is a readable ticket).

    The work is staged in successive projections (normalise the digits of the
    whole line once, split once, then type each field) so that no step is
    evaluated twice for a row. Fields are stripped one by one, not the line.
    """
    lines = distinct.where(~text.is_blank("value"))
    stage1 = lines.select("source_file", "line_no", "value", text.ascii_digits("value").alias("_norm"))
    stage2 = stage1.select(
        "source_file", "line_no", "value", text.split_fields(F.col("_norm")).alias("_f")
    )
    stage3 = stage2.select(
        "source_file",
        "line_no",
        "value",
        F.size("_f").alias("_nf"),
        text.strip(F.get(F.col("_f"), 0)).alias("_f1"),
        text.strip(F.get(F.col("_f"), 1)).alias("_f2"),
        text.strip(F.get(F.col("_f"), 2)).alias("_f3"),
        F.get(F.col("_f"), 3).alias("_items"),
    )
    stage4 = stage3.select(
        "source_file",
        "line_no",
        "value",
        "_nf",
        text.date_from_ascii(F.col("_f1")).alias("fecha"),
        text.int_from_ascii(F.col("_f2"), "int").alias("id_tienda"),
        text.int_from_ascii(F.col("_f3"), "bigint").alias("id_cliente"),
        "_items",
    )
    motivo = (
        F.when(F.col("_nf") < 4, F.lit("few_fields"))
        .when(F.col("fecha").isNull(), F.lit("bad_date"))
        .when(F.col("id_tienda").isNull(), F.lit("bad_store"))
        .when(F.col("id_cliente").isNull(), F.lit("bad_client"))
    )
    parsed = stage4.select(
        "source_file", "line_no", "value", "fecha", "id_tienda", "id_cliente", "_items", motivo.alias("motivo")
    )
    # A filter on the outcome (motivo) would be pushed below these
    # projections with the whole parse substituted into it, so every line
    # would be parsed twice. Filters are not pushed through a generator:
    # a one-row inline() keeps them above the parse.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def ticket_id(source_file: Column | str = "source_file", line_no: Column | str = "line_no") -> Column:
    """Stable ticket id ``source_file:line_no``."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.concat(sf, F.lit(":"), ln.cast("string"))


def parse_ticket_lines(raw: DataFrame) -> DataFrame:
    """Readable tickets: id_transaccion, source_file, line_no, fecha, id_tienda,
    id_cliente, items (ARRAY<BIGINT>, line order, repeats kept, may be empty)."""
    return classify_lines(raw).where(F.col("motivo").isNull()).select(
        ticket_id().alias("id_transaccion"),
        "source_file",
        "line_no",
        "fecha",
        "id_tienda",
        "id_cliente",
        text.values_of_ascii_digit_tokens(text.raw_tokens("_items")).alias("items"),
    )
