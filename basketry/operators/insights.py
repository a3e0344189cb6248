"""Reports beyond the dashboard: retention, missing catalogue entries, what
segments buy, larger association rules, and a forecast of daily tickets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.aggregates import category_set
from basketry.operators.catalog import MAX_CATEGORY, MIN_CATEGORY

MIN_SUPPORT = 0.02
RULE_SCHEMA = "antecedentes array<int>, consecuente int, n_canastas bigint, support double, confidence double, lift double"
FORECAST_DAYS = 28
#: Weeks of history behind a forecast, and how much a week counts against the one after it.
HISTORY_WEEKS = 12
WEEK_WEIGHT = 0.8


def client_retention(tickets: DataFrame) -> DataFrame:
    """Clients by month of their first ticket and months since, stores pooled.

    Tickets are reduced to one row per client and month before anything else.
    """
    months = tickets.select("id_cliente", F.trunc("fecha", "month").alias("mes")).distinct()
    first = F.min("mes").over(Window.partitionBy("id_cliente"))
    passed = F.months_between(F.col("mes"), F.col("cohorte")).cast("int")
    counts = (
        months.withColumn("cohorte", first)
        .groupBy("cohorte", passed.alias("meses"))
        .agg(F.count(F.lit(1)).alias("n_clientes"))
    )
    # All clients of a cohort are there in its first month.
    size = F.max(F.when(F.col("meses") == 0, F.col("n_clientes"))).over(Window.partitionBy("cohorte"))
    return counts.withColumn("n_cohorte", size).select(
        "cohorte", "meses", "n_cohorte", "n_clientes", (F.col("n_clientes") / F.col("n_cohorte")).alias("retencion")
    )


def items_without_category(tickets: DataFrame, sku_map: DataFrame, catalog_skus: DataFrame) -> DataFrame:
    """Products that give no unit, with their sales and whether the catalogue lists them.

    ``tickets`` holds parsed tickets of stores that record products, with ``items``.
    Items are summed up per product before they meet the catalogue.
    """
    item = tickets.select("id_tienda", "fecha", "items", F.explode(F.array_distinct("items")).alias("id_producto"))
    item = item.where(~F.col("id_producto").between(1, 50))  # such an item is a category itself
    units = F.size(F.filter("items", lambda i: i == F.col("id_producto")))
    sold = item.groupBy("id_producto").agg(
        F.sum(units).alias("n_unidades"),
        F.count(F.lit(1)).alias("n_transacciones"),
        F.sort_array(F.collect_set("id_tienda")).alias("tiendas"),
        F.min("fecha").alias("fecha_min"),
        F.max("fecha").alias("fecha_max"),
    )
    listed = catalog_skus.select("id_producto", F.lit(True).alias("listed")).distinct()
    return (
        sold.join(sku_map.select("id_producto"), "id_producto", "left_anti")
        .join(listed, "id_producto", "left")
        .select(*sold.columns, F.coalesce("listed", F.lit(False)).alias("en_catalogo"))
    )


def segment_categories(units: DataFrame, segments: DataFrame, categories: DataFrame) -> DataFrame:
    """Units of each category per customer segment, and how far above the average.

    Units are counted per client and category before the segments are joined.
    """
    per_client = units.groupBy("id_tienda", "id_cliente", "id_categoria").agg(F.count(F.lit(1)).alias("n"))
    sold = (
        per_client.join(segments.select("id_tienda", "id_cliente", "cluster_id"), ["id_tienda", "id_cliente"])
        .groupBy("cluster_id", "id_categoria")
        .agg(F.sum("n").alias("unidades"), F.count(F.lit(1)).alias("n_clientes"))
    )

    def total(*by: str):  # over at most 50 categories of a few segments
        return F.sum("unidades").over(Window.partitionBy(*by))

    share = F.col("unidades") / total("cluster_id")
    shares = sold.select(
        "*", share.alias("participacion"), (share / (total("id_categoria") / total())).alias("indice")
    )
    return shares.join(F.broadcast(categories), "id_categoria", "left").select(
        "cluster_id", "id_categoria", "nombre_categoria", "unidades", "n_clientes", "participacion", "indice"
    )


def _count_sets(baskets: DataFrame, sets: list[int]) -> DataFrame:
    """How many baskets contain each of the sets: ``bits`` and ``n_set``.

    ``baskets`` has a category set and its number of baskets a row. Each task returns one row a set.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(sets), np.int64)
        for batch in batches:
            basket, n = (column.to_numpy() for column in batch.columns)
            for i, bits in enumerate(sets):
                found[i] += n[(basket & bits) == bits].sum()
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(found)], ["bits", "n"])

    return baskets.mapInArrow(count, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n_set"))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of categories that at least ``least`` baskets contain: ``bits`` and ``n_set``.

    Equal baskets are counted once with their number. Sets grow by one category a round,
    and a set is counted only if all its parts were frequent. Only the frequent sets
    come to the driver.
    """
    counted = baskets.groupBy(category_set("categorias").alias("basket")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[int, int] = {}
    sets = [1 << c for c in range(MIN_CATEGORY, MAX_CATEGORY + 1)]
    try:
        while sets:
            frequent = {r.bits: r.n_set for r in _count_sets(counted, sets).where(F.col("n_set") >= least).collect()}
            found |= frequent
            single = [s for s in found if s.bit_count() == 1]
            larger = {s | one for s in frequent for one in single if one > s}
            sets = [s for s in larger if all(s ^ one in frequent for one in single if s & one)]
    finally:
        counted.unpersist()
    return baskets.sparkSession.createDataFrame(list(found.items()), "bits long, n_set long")


def mine_category_rules(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = 0.08, min_baskets: int = 100
) -> DataFrame:
    """Rules from every frequent set of categories to one more category.

    Both thresholds are checked on whole numbers. No rules from fewer than
    ``min_baskets`` baskets.
    """
    n = baskets.count()
    if n < min_baskets:
        return baskets.sparkSession.createDataFrame([], RULE_SCHEMA)
    least = -(-round(min_support * 10_000) * n // 10_000)  # rounded up
    items = F.expr("filter(sequence(1, 50), c -> getbit(bits, c) = 1)").alias("items")
    sets = frequent_sets(baskets, max(1, least)).select(items, "n_set")
    split = sets.where(F.size("items") > 1).select(
        "n_set", F.explode("items").alias("consecuente"), "items"
    ).withColumn("antecedentes", F.array_remove("items", F.col("consecuente")))
    left = sets.select(F.col("items").alias("antecedentes"), F.col("n_set").alias("n_left"))
    right = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consecuente"), F.col("n_set").alias("n_right"))
    confidence = F.col("n_set") / F.col("n_left")
    found = split.join(left, "antecedentes").join(F.broadcast(right), "consecuente")  # at most 50 categories
    found = found.where(F.col("n_set") * 10_000 >= F.lit(round(min_confidence * 10_000)) * F.col("n_left"))
    return found.select(
        "antecedentes",
        "consecuente",
        F.col("n_set").alias("n_canastas"),
        F.round(F.col("n_set") / F.lit(n), 4).alias("support"),
        F.round(confidence, 4).alias("confidence"),
        F.round(confidence * F.lit(n) / F.col("n_right"), 4).alias("lift"),
    )


def past_and_later(baskets: DataFrame, cut: dt.date) -> DataFrame:
    """Clients with baskets both before a date and from it on: ``bits`` and ``later``, the
    categories of each time.

    Both are united in one grouping, so a client's baskets are never joined.
    """
    past = F.col("fecha") < F.lit(cut)
    clients = baskets.select("id_cliente", past.alias("past"), category_set("categorias").alias("bits")).groupBy("id_cliente").agg(
        F.bit_or(F.when(F.col("past"), F.col("bits"))).alias("bits"),
        F.bit_or(F.when(~F.col("past"), F.col("bits"))).alias("later"),
    )
    return clients.where("bits IS NOT NULL AND later IS NOT NULL")


def hits_by_rank(recommended: DataFrame) -> DataFrame:
    """How often clients bought ``later`` what was recommended, per rank."""
    hit = F.expr("getbit(later, id_categoria)")
    return (
        recommended.groupBy("rango")
        .agg(F.count(F.lit(1)).alias("n_recomendaciones"), F.sum(hit).cast("bigint").alias("n_aciertos"))
        .select("*", (F.col("n_aciertos") / F.col("n_recomendaciones")).alias("precision"))
    )


def backtest_recommendations(recommended: DataFrame, later: DataFrame) -> DataFrame:
    """How often clients with ``later`` baskets bought what was recommended, per rank.

    For recommendations from elsewhere; with the clients' own baskets at hand,
    :func:`past_and_later` saves the join.
    """
    bought = later.groupBy("id_cliente").agg(F.bit_or(category_set("categorias")).alias("later"))
    return hits_by_rank(recommended.join(bought, "id_cliente"))


def forecast_store_tickets(por_dia: DataFrame, lo: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Daily tickets of each store from ``lo`` on: a weighted mean of the same
    weekday in the weeks before, later weeks counting more.

    A day without tickets counts as 0 from the store's first ticket on.
    """
    first = F.lit(lo)
    past = por_dia.where(F.col("fecha") < first)
    stores = past.groupBy("id_tienda").agg(F.min("fecha").alias("since"))
    dates = stores.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")).withColumn(
        "fecha", F.date_add(first, F.col("ahead"))
    )
    week = F.explode(F.sequence(F.lit(1), F.lit(HISTORY_WEEKS))).alias("week")
    before = F.date_add(first, (F.col("ahead") % 7 - 7 * F.col("week")).cast("int")).alias("before")
    seen = dates.select("*", week).select("*", before)
    sold = por_dia.groupBy("id_tienda", "fecha").agg(F.sum("n_transacciones").alias("n"))
    old = sold.where(F.col("fecha") < first).select("id_tienda", F.col("fecha").alias("before"), F.col("n").alias("then"))
    weight = F.when(F.col("before") >= F.col("since"), F.pow(F.lit(WEEK_WEIGHT), F.col("week")))
    then = F.coalesce("then", F.lit(0))
    expected = seen.join(old, ["id_tienda", "before"], "left").groupBy("id_tienda", "fecha").agg(
        F.coalesce(F.try_divide(F.sum(weight * then), F.sum(weight)), F.lit(0.0)).alias("pronostico"),
        F.max(F.when(F.col("week") == 1, then)).alias("referencia"),
    )
    return expected.join(sold, ["id_tienda", "fecha"], "left").select(
        "id_tienda", "fecha", "pronostico", "referencia", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_transacciones")
    )
