"""Pairwise association rules between categories, and recommendations.

Baskets are the distinct categories of a ticket, so there are at most
50 * 49 / 2 = 1 225 category pairs. A task counts them all at once as a matrix
product of its baskets, without a row per pair of a basket, so it never ships
more than 1 225 pair counts and the shuffle after it is tiny whatever the
number of baskets.
Rule tables are bounded by 50 antecedents x 25 rules, which is why they may
always be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from basketry.operators.aggregates import category_set
from basketry.operators.catalog import MAX_CATEGORY
from basketry.operators.joins import broadcast_if_small
from basketry.operators.validation import BASE_STORES

MIN_CONFIDENCE = 0.08
RULES_PER_ANTECEDENT = 25
MIN_BASKETS = 100
RECOMMENDATIONS = 8

RULE_COLUMNS = ["antecedent", "consequent", "support", "confidence", "lift", "rango"]


def multi_category_baskets(canastas: DataFrame) -> DataFrame:
    """Baskets with at least two categories."""
    return canastas.where(F.size("categorias") >= 2)


def _count_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Baskets with both a and b (a <= b) among a task's baskets. Category 0 is in every basket."""
    counts = np.zeros((MAX_CATEGORY + 1, MAX_CATEGORY + 1), np.int64)
    for batch in batches:
        categories = batch.column(0)
        basket = np.repeat(np.arange(len(categories)), categories.value_lengths().to_numpy())
        has = np.zeros((len(categories), MAX_CATEGORY + 1), np.float64)
        has[:, 0] = 1
        has[basket, categories.flatten().to_numpy()] = 1
        counts += (has.T @ has).astype(np.int64)
    a, b = np.nonzero(np.triu(counts))
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(counts[a, b])], ["a", "b", "n"])


def _together(baskets: DataFrame) -> DataFrame:
    """Baskets with both a and b, for a <= b; a task hands on one row per pair of categories."""
    counted = baskets.select("categorias").mapInArrow(_count_together, "a int, b int, n long")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("n"))


def cooccurrence_pairs(baskets: DataFrame) -> DataFrame:
    """Baskets containing both a and b, for every co-occurring pair a < b."""
    return _together(baskets).where("a > 0 AND a < b").select("a", "b", F.col("n").alias("n_ab"))


def category_basket_counts(baskets: DataFrame) -> DataFrame:
    """Baskets containing each category, with the number of baskets N.

    N is counted as the baskets of category 0 and spread over the at most 50
    result rows by a window, so no join with a one-row table is needed.
    """
    counted = _together(baskets).where("a = b")
    total = F.max(F.when(F.col("a") == 0, F.col("n"))).over(Window.partitionBy())
    return counted.select(F.col("a").alias("id_categoria"), F.col("n").alias("n_canastas"), total.alias("n_total")).where(
        F.col("id_categoria") != 0
    )


def train_rules(
    baskets: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    per_antecedent: int = RULES_PER_ANTECEDENT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Rules x -> y with support, confidence and lift rounded to 4 places.

    Kept when the unrounded confidence reaches ``min_confidence``; the best
    ``per_antecedent`` per antecedent by rounded lift, rounded confidence,
    then consequent. No rules when there are fewer than ``min_baskets``
    baskets.
    """

    def alone(*by: str) -> Column:  # over at most 51 x 51 rows, so the baskets are read once
        return F.max(F.when(F.col("a") == F.col("b"), F.col("n_ab"))).over(Window.partitionBy(*by))

    # Category 0 is in every basket, so no other has more.
    stats = _together(baskets).select(
        "a", "b", F.col("n").alias("n_ab")
    ).select("*", alone("a").alias("n_a"), alone("b").alias("n_b"), alone().alias("n"))
    stats = stats.where("a > 0 AND a < b").where(F.col("n") >= min_baskets)
    n = F.col("n").cast("double")
    support = F.col("n_ab") / n
    lift = support / ((F.col("n_a") / n) * (F.col("n_b") / n))
    both = stats.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("x"), F.col("b").alias("y"), F.col("n_a").alias("n_x")),
                F.struct(F.col("b").alias("x"), F.col("a").alias("y"), F.col("n_b").alias("n_x")),
            )
        ).alias("d"),
        support.alias("support"),
        lift.alias("lift"),
        "n_ab",
    )
    conf = F.col("n_ab") / F.col("d.n_x").cast("double")
    kept = both.where(conf >= F.lit(min_confidence)).select(
        F.col("d.x").cast("int").alias("antecedent"),
        F.col("d.y").cast("int").alias("consequent"),
        F.round(F.col("support"), 4).alias("support"),
        F.round(conf, 4).alias("confidence"),
        F.round(F.col("lift"), 4).alias("lift"),
    )
    w = Window.partitionBy("antecedent").orderBy(
        F.col("lift").desc(), F.col("confidence").desc(), F.col("consequent").asc()
    )
    return (
        kept.withColumn("rango", F.row_number().over(w).cast("int"))
        .where(F.col("rango") <= per_antecedent)
        .select(*RULE_COLUMNS)
    )


def rules_by_antecedent(rules: DataFrame) -> DataFrame:
    """One row per antecedent with its rules in rank order."""
    grouped = rules.groupBy("antecedent").agg(
        F.count(F.lit(1)).cast("int").alias("n_reglas"),
        F.array_sort(
            F.collect_list(F.struct("rango", "consequent", "support", "confidence", "lift"))
        ).alias("r"),
    )
    return grouped.select(
        "antecedent",
        "n_reglas",
        F.transform(
            "r",
            lambda x: F.struct(
                x["consequent"].alias("consequent"),
                x["support"].alias("support"),
                x["confidence"].alias("confidence"),
                x["lift"].alias("lift"),
            ),
        ).alias("reglas"),
    )


def rules_meta(rules: DataFrame, baskets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rule count, training baskets, threshold and categories seen, one row.

    The rule rows and the per-category rows are stacked and aggregated once.
    """
    cats = category_basket_counts(baskets).select(
        F.lit(0).alias("is_rule"), "id_categoria", "n_total"
    )
    rule_rows = rules.select(
        F.lit(1).alias("is_rule"),
        F.lit(None).cast("int").alias("id_categoria"),
        F.lit(None).cast("bigint").alias("n_total"),
    )
    return cats.unionByName(rule_rows).agg(
        F.coalesce(F.sum("is_rule"), F.lit(0)).cast("bigint").alias("n_reglas"),
        F.coalesce(F.max("n_total"), F.lit(0)).cast("bigint").alias("n_canastas"),
        F.lit(min_confidence).cast("double").alias("min_confidence"),
        F.count("id_categoria").cast("bigint").alias("n_categorias"),
    )


def recommend(clients: DataFrame, rules: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """Up to n new categories per client from the rules: rango, id_categoria, puntos.

    ``clients`` holds one row per client with ``bits``, the categories bought; its
    other columns are kept. The scores of a client follow from that number,
    without a row per bought category and rule.
    """
    weights = np.zeros((MAX_CATEGORY + 1, MAX_CATEGORY + 1), np.int64)
    for r in rules.select("antecedent", "consequent", "lift", "confidence").collect():  # at most 50 x 25 rows
        # both have four decimals, so whole numbers give exact sums and ties
        weights[r.antecedent, r.consequent] += round(r.lift * 10_000) * round(r.confidence * 10_000)

    @arrow_udf("array<struct<rango:int,id_categoria:int,puntos:long>>")
    def best(bits: pa.Array) -> pa.Array:
        bought = bits.to_numpy()[:, None] >> np.arange(MAX_CATEGORY + 1) & 1
        scores = np.where(bought, 0, bought @ weights)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]  # equal scores: lower category first
        scores = np.take_along_axis(scores, order, axis=1)
        client, place = np.nonzero(scores)
        ends = np.cumsum(np.bincount(client, minlength=len(bits)))
        found = pa.StructArray.from_arrays(
            [pa.array(place + 1, pa.int32()), pa.array(order[client, place], pa.int32()), pa.array(scores[client, place])],
            ["rango", "id_categoria", "puntos"],
        )
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), found)

    others = [c for c in clients.columns if c != "bits"]
    return clients.select(*others, F.inline(best("bits")))


def recommend_for_clients(
    history: DataFrame, rules: DataFrame, categories: DataFrame, n: int = RECOMMENDATIONS
) -> DataFrame:
    """Up to n new categories per client from the rules.

    ``history`` holds baskets (id_cliente, categorias). They are united per client
    as bits of one number, which tasks do before the shuffle.
    """
    bits = F.coalesce(F.bit_or(category_set("categorias")), F.lit(0)).cast("bigint")
    top = recommend(history.groupBy("id_cliente").agg(bits.alias("bits")), rules, n)
    return top.join(F.broadcast(categories), "id_categoria", "left").select(
        "id_cliente",
        "rango",
        "id_categoria",
        "nombre_categoria",
        F.round(F.col("puntos") / 1e8, 3).alias("score"),
    )


def recommend_for_requests(
    requests: DataFrame, baskets: DataFrame, rules: DataFrame, categories: DataFrame, n: int = RECOMMENDATIONS
) -> DataFrame:
    """Up to n new categories for each request about one client.

    A request has its own ``tiendas`` (null: the base stores) and dates
    (``fecha_min``, ``fecha_max``; null: open). The baskets of the clients asked about
    are first united per client, store and day, as bits of one number, so a client
    with a tenth of all tickets has few rows when its requests are joined.
    """
    base = F.array(*[F.lit(s) for s in BASE_STORES])
    asked = requests.select(
        "request_id", "id_cliente", F.coalesce("tiendas", base).alias("tiendas"), "fecha_min", "fecha_max"
    )
    # Few clients asked about are looked up in a broadcast set before the shuffle.
    clients = broadcast_if_small(asked.select("id_cliente").distinct())
    days = (
        baskets.join(clients, "id_cliente", "left_semi")
        .groupBy("id_cliente", "id_tienda", "fecha")
        .agg(F.bit_or(category_set("categorias")).alias("bits"))
    )
    inside = (
        F.exists("tiendas", lambda t: t.eqNullSafe(F.col("id_tienda")))
        & (F.col("fecha_min").isNull() | (F.col("fecha") >= F.col("fecha_min")))
        & (F.col("fecha_max").isNull() | (F.col("fecha") <= F.col("fecha_max")))
    )
    bought = asked.join(days, "id_cliente").where(inside).groupBy("request_id", "id_cliente").agg(F.bit_or("bits").alias("bits"))
    weight = F.col("lift").cast("decimal(14,4)") * F.col("confidence").cast("decimal(5,4)")
    rule = F.broadcast(rules.select("antecedent", "consequent", weight.alias("w")))  # at most 50 x 25 rows
    antecedent = F.explode(F.expr("filter(sequence(1, 50), c -> getbit(bits, c) = 1)")).alias("antecedent")
    candidates = bought.select("*", antecedent).join(rule, "antecedent").where("getbit(bits, consequent) = 0")
    scores = candidates.groupBy("request_id", "id_cliente", "consequent").agg(F.sum("w").alias("score"))
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("consequent").asc())
    top = scores.withColumn("rango", F.row_number().over(w).cast("int")).where(F.col("rango") <= n)
    return top.join(F.broadcast(categories), top.consequent == categories.id_categoria, "left").select(
        "request_id", "id_cliente", "rango", F.col("consequent").alias("id_categoria"), "nombre_categoria",
        F.round("score", 3).cast("double").alias("score"),
    )


def recommend_for_categories(rules: DataFrame, categories: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """For each antecedent category, its n consequents with highest lift."""
    w = Window.partitionBy("antecedent").orderBy(F.col("lift").desc(), F.col("consequent").asc())
    top = rules.withColumn("r", F.row_number().over(w).cast("int")).where(F.col("r") <= n)
    return top.join(F.broadcast(categories), top.consequent == categories.id_categoria, "left").select(
        F.col("antecedent").alias("id_categoria_origen"),
        F.col("r").alias("rango"),
        F.col("consequent").alias("id_categoria"),
        "nombre_categoria",
        F.round("lift", 3).alias("score"),
        F.round("confidence", 3).alias("confidence"),
    )


def remap_baskets(canastas: DataFrame, small_sku_map: dict[int, int], category_id_stores=(102,)) -> DataFrame:
    """Look categories of SKU-store baskets up once more as if they were SKUs.

    Only SKUs 1..50 can match a category id, so ``small_sku_map`` holds at
    most 50 entries and becomes an array literal indexed by the category.
    """
    lookup = F.array(*[F.lit(small_sku_map.get(i)).cast("int") for i in range(1, 51)])
    remapped = F.transform(
        F.col("categorias"), lambda c: F.coalesce(F.element_at(lookup, c), c)
    )
    cleaned = F.array_sort(F.array_distinct(F.filter(remapped, lambda c: c.between(1, 50))))
    return canastas.withColumn(
        "categorias",
        F.when(F.col("id_tienda").isin(list(category_id_stores)), F.col("categorias")).otherwise(cleaned),
    )
