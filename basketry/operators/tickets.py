"""Item normalisation and the ticket-grain tables.

Store 102 writes category ids on its tickets; every other store writes SKUs
that the product map turns into categories. The result is the unit fact
table (one row per sold unit) and, grouped per ticket, the ticket table with
basket size and the basket of distinct categories.

The build keeps the units of a ticket in an array on the ticket's own row, so
basket size, basket and units per category follow from that row alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from basketry.functions import text
from basketry.functions.calendar import weekday_name
from basketry.operators.catalog import MAX_CATEGORY, MIN_CATEGORY, category_in_range
from basketry.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, row_count_at_most
from basketry.operators.parse import TICKET_KEY, ticket_id

# Stores whose ticket items are category ids rather than SKUs.
CATEGORY_ID_STORES = (102,)

TICKET_COLUMNS = ["fecha", "id_tienda", "id_cliente"]


def resolve_units(
    tickets: DataFrame,
    sku_map: DataFrame,
    category_id_stores=CATEGORY_ID_STORES,
    check_broadcast: bool = True,
) -> DataFrame:
    """One row per kept unit: source_file, line_no, fecha, id_tienda,
    id_cliente, id_categoria.

    ``tickets`` holds parsed tickets with the text ``_items`` of their item field
    (digits already in ASCII); tokens that are not all digits or do not fit
    BIGINT are no items. ``sku_map`` maps
    id_producto to id_categoria. An item of a category-id store is kept when
    it lies in 1..50; an item of another store becomes its SKU's category, or
    itself when unmapped and within 1..50; other items are dropped.
    """
    tokens = tickets.select(*TICKET_KEY, *TICKET_COLUMNS, F.explode(text.raw_tokens("_items")).alias("_tok"))
    units = tokens.select(
        *TICKET_KEY,
        *TICKET_COLUMNS,
        F.when(F.col("_tok").rlike(text.DIGITS_PATTERN), F.col("_tok").try_cast("bigint")).alias("item"),
    ).where(F.col("item").isNotNull())
    lookup = sku_map.select(
        F.col("id_producto").alias("_sku"), F.col("id_categoria").alias("_sku_cat")
    )
    if check_broadcast:
        lookup = broadcast_if_small(lookup)
    by_category = F.col("id_tienda").isin(list(category_id_stores))
    joined = units.join(
        lookup, (~by_category) & (F.col("item") == F.col("_sku")), "left"
    )
    item_as_category = F.when(category_in_range(F.col("item")), F.col("item").cast("int"))
    categoria = F.when(by_category, item_as_category).otherwise(
        F.coalesce(F.col("_sku_cat"), item_as_category)
    )
    return joined.select(
        *TICKET_KEY, *TICKET_COLUMNS, categoria.alias("id_categoria")
    ).where(F.col("id_categoria").isNotNull())


def _item_values(tokens: pa.Array) -> pa.Array:
    """The tokens' values as BIGINT; null unless all characters are the digits 0-9 and it fits."""
    digits = pc.ascii_ltrim(tokens, "0")
    length = pc.binary_length(digits)
    fits = pc.or_(pc.less(length, 19), pc.and_(pc.equal(length, 19), pc.less_equal(digits, str(2**63 - 1))))
    usable = pc.and_(pc.match_substring_regex(tokens, text.DIGITS_PATTERN), fits)
    return pc.if_else(usable, pc.if_else(pc.equal(digits, ""), "0", digits), None).cast(pa.int64())


def _tokens(items: pa.Array) -> pa.Array:
    """The items of each item field. White space at the end is cut first: the split
    looks past the end of a text there, and may leave a carriage return on the last item."""
    return pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(items))


def _categories_of(items: Column, by_category: Column, sku_map: DataFrame) -> Column:
    """The category of each item of an item field, without the items that have none.

    Each different token of a batch of fields is read and looked up once.
    ``sku_map`` is small enough to be sent to every executor.
    """
    known = sku_map.select("id_producto", "id_categoria").toArrow().sort_by("id_producto")
    shared = sku_map.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in known.columns))

    @arrow_udf("array<int>")
    def look_up(items: pa.Array, by_category: pa.Array) -> pa.Array:
        skus, categories = shared.value
        fields = _tokens(items)
        tokens = fields.flatten().dictionary_encode()
        ticket = np.repeat(np.arange(len(items)), fields.value_lengths().to_numpy())
        item = pc.fill_null(_item_values(tokens.dictionary), -1).to_numpy()
        own = np.where((item >= MIN_CATEGORY) & (item <= MAX_CATEGORY), item, 0)
        mapped = own
        if len(skus):
            at = np.minimum(np.searchsorted(skus, item), len(skus) - 1)
            mapped = np.where((skus[at] == item) & (item >= 0), categories[at], own)
        token = tokens.indices.to_numpy()
        found = np.where(by_category.to_numpy(zero_copy_only=False)[ticket], own[token], mapped[token])
        ends = np.cumsum(np.bincount(ticket[found > 0], minlength=len(items)))
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(found[found > 0], pa.int32())
        )

    return look_up(items, by_category)


def resolve_tickets(classified: DataFrame, sku_map: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Classified lines with ``unidades``, the category of every unit of the line.

    The rules are those of :func:`resolve_units`. Lines that give no ticket have an
    empty array; only they keep their ``value``, and ``motivo`` says why. With more
    than ``max_rows`` products, the items are joined with them instead of looked up.
    """
    readable = F.col("motivo").isNull()
    none = F.array().cast("array<int>")
    if row_count_at_most(sku_map, max_rows):
        items = F.when(readable, F.col("_items")).otherwise(F.lit(""))
        by_category = F.coalesce(F.col("id_tienda").isin(list(CATEGORY_ID_STORES)), F.lit(False))
        found = classified.withColumn("unidades", _categories_of(items, by_category, sku_map))
    else:
        units = resolve_units(classified.where(readable), sku_map, check_broadcast=False)
        per_ticket = units.groupBy(*TICKET_KEY).agg(F.collect_list("id_categoria").alias("unidades"))
        found = classified.join(per_ticket, TICKET_KEY, "left").withColumn("unidades", F.coalesce("unidades", none))
    no_units = F.size("unidades") == 0
    return found.select(
        *TICKET_KEY,
        F.when(no_units, F.col("value")).alias("value"),
        F.when(no_units, F.coalesce("motivo", F.lit("no_units"))).alias("motivo"),
        *TICKET_COLUMNS,
        "unidades",
    )


def unit_rows(resolved: DataFrame) -> DataFrame:
    """One row per unit of resolved tickets, as :func:`resolve_units` gives them."""
    return resolved.select(*TICKET_KEY, *TICKET_COLUMNS, F.explode("unidades").alias("id_categoria"))


def resolved_baskets(resolved: DataFrame) -> DataFrame:
    """The rows of :func:`tickets_with_baskets`, each from its own resolved ticket."""
    return resolved.where(F.col("motivo").isNull()).select(
        ticket_id().alias("id_transaccion"),
        *TICKET_COLUMNS,
        F.size("unidades").cast("bigint").alias("cantidad"),
        F.array_sort(F.array_distinct("unidades")).alias("categorias"),
    )


def resolved_category_units(resolved: DataFrame) -> DataFrame:
    """The rows of :func:`ticket_category_units`, each from its own resolved ticket."""
    category = F.explode(F.array_distinct("unidades")).alias("id_categoria")
    units = F.size(F.filter("unidades", lambda u: u == F.col("id_categoria"))).cast("bigint")
    rows = resolved.select(ticket_id().alias("id_transaccion"), "unidades", category)
    return rows.select("id_transaccion", "id_categoria", units.alias("unidades"))


def ticket_units(units: DataFrame) -> DataFrame:
    """The fact table: fecha, id_tienda, id_cliente, id_transaccion, id_categoria."""
    return units.select(
        "fecha", "id_tienda", "id_cliente", ticket_id().alias("id_transaccion"), "id_categoria"
    )


def ticket_category_units(units: DataFrame) -> DataFrame:
    """Units per (ticket, category)."""
    return (
        units.groupBy(*TICKET_KEY, "id_categoria")
        .agg(F.count(F.lit(1)).alias("unidades"))
        .select(ticket_id().alias("id_transaccion"), "id_categoria", "unidades")
    )


def tickets_with_baskets(units: DataFrame) -> DataFrame:
    """One row per ticket with units: ticket columns, id_transaccion, cantidad
    (units) and categorias (distinct categories, ascending)."""
    grouped = units.groupBy(*TICKET_KEY, *TICKET_COLUMNS).agg(
        F.count(F.lit(1)).alias("cantidad"),
        F.array_sort(F.collect_set("id_categoria")).alias("categorias"),
    )
    return grouped.select(
        ticket_id().alias("id_transaccion"), *TICKET_COLUMNS, "cantidad", "categorias"
    )


def por_tx(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "fecha",
        "id_tienda",
        "id_transaccion",
        "id_cliente",
        "cantidad",
        F.month("fecha").alias("mes"),
        weekday_name(F.col("fecha")).alias("dia_semana"),
    )


def canastas(tickets: DataFrame) -> DataFrame:
    return tickets.select("fecha", "id_tienda", "id_transaccion", "id_cliente", "categorias")
