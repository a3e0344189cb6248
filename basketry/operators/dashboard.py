"""Dashboard metrics over the built tables under a store and date filter.

The filter keeps day-grain rows whose store is selected and whose date lies
in the inclusive range; client rows pass when their store is selected and
their activity span overlaps the range (their values stay lifetime totals).

Each metric is one small plan: the filter lands in the Parquet scan (store
partitions are pruned, dates skip row groups), aggregates combine map-side,
and rankings use ``orderBy().limit()`` (a per-task top-k, never a full sort).
Windows here only ever see the handful of rows that survive a top-k or a
grouping bounded by the calendar (7 weekdays x 12 months).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import calendar

FEATURES = ["n_transacciones", "unidades", "n_categorias", "frecuencia_semanal"]


@dataclass(frozen=True)
class DashboardFilter:
    stores: tuple[int, ...] = (102, 103, 107)
    lo: dt.date = dt.date(2023, 3, 1)
    hi: dt.date = dt.date(2024, 2, 29)

    def days(self) -> Column:
        return F.col("id_tienda").isin(list(self.stores)) & F.col("fecha").between(
            F.lit(self.lo), F.lit(self.hi)
        )

    def clients(self) -> Column:
        return (
            F.col("id_tienda").isin(list(self.stores))
            & (F.col("fecha_max") >= F.lit(self.lo))
            & (F.col("fecha_min") <= F.lit(self.hi))
        )


DEFAULT_FILTER = DashboardFilter()


def _ranked(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """Top n rows of ``df`` by ``order`` with rango 1..n."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rango"), *columns)


def kpis(por_dia: DataFrame, por_cliente: DataFrame, f: DashboardFilter = DEFAULT_FILTER,
         approximate: bool = False) -> DataFrame:
    """Units, tickets and distinct clients under the filter, in one aggregate.

    The day rows and client rows are stacked and aggregated once, so no join
    is needed. ``approximate`` counts clients with a HyperLogLog sketch of
    2^14 registers (relative standard deviation 0.8 %), which keeps a
    fixed-size sketch per task instead of shuffling every client id.
    """
    days = por_dia.where(f.days()).select(
        "unidades", "n_transacciones", F.lit(None).cast("bigint").alias("id_cliente")
    )
    clients = por_cliente.where(f.clients()).select(
        F.lit(None).cast("bigint").alias("unidades"),
        F.lit(None).cast("bigint").alias("n_transacciones"),
        "id_cliente",
    )
    distinct = (
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", 14))
        if approximate
        else F.count_distinct("id_cliente")
    )
    return days.unionByName(clients).agg(
        F.coalesce(F.sum("unidades"), F.lit(0)).cast("bigint").alias("unidades"),
        F.coalesce(F.sum("n_transacciones"), F.lit(0)).cast("bigint").alias("n_transacciones"),
        distinct.cast("bigint").alias("n_clientes"),
    )


def top_categorias(por_categoria: DataFrame, f: DashboardFilter = DEFAULT_FILTER, n: int = 10) -> DataFrame:
    sums = por_categoria.where(f.days()).groupBy("id_categoria", "nombre_categoria").agg(
        F.sum("cantidad").alias("unidades")
    )
    return _ranked(
        sums,
        [F.col("unidades").desc(), F.col("id_categoria").asc()],
        n,
        ["id_categoria", "nombre_categoria", "unidades"],
    )


def top_clientes(por_cliente: DataFrame, f: DashboardFilter = DEFAULT_FILTER, n: int = 10) -> DataFrame:
    sums = por_cliente.where(f.clients()).groupBy("id_cliente").agg(
        F.sum("n_transacciones").alias("n_transacciones")
    )
    return _ranked(
        sums,
        [F.col("n_transacciones").desc(), F.col("id_cliente").asc()],
        n,
        ["id_cliente", "n_transacciones"],
    )


def serie_dia(por_dia: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return (
        por_dia.where(f.days())
        .groupBy("fecha")
        .agg(F.sum("n_transacciones").alias("n_transacciones"), F.sum("unidades").alias("unidades"))
        .orderBy("fecha")
    )


def serie_semana(por_dia: DataFrame, por_semana: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Tickets per ISO week over whole weeks touched by the filtered days."""
    weeks = (
        por_dia.where(f.days())
        .select(calendar.iso_week_label(F.col("fecha")).alias("anio_semana"))
        .distinct()
    )
    return (
        por_semana.where(F.col("id_tienda").isin(list(f.stores)))
        .join(weeks, "anio_semana", "left_semi")
        .groupBy("anio_semana")
        .agg(F.sum("n_transacciones").alias("n_transacciones"))
        .orderBy("anio_semana")
    )


def categorias_volumen(por_categoria: DataFrame, f: DashboardFilter = DEFAULT_FILTER, n: int = 10) -> DataFrame:
    sums = por_categoria.where(f.days()).groupBy("nombre_categoria").agg(
        F.sum("cantidad").alias("unidades")
    )
    return _ranked(
        sums,
        [F.col("unidades").desc(), F.col("nombre_categoria").asc()],
        n,
        ["nombre_categoria", "unidades"],
    )


def category_share(volumen: DataFrame) -> DataFrame:
    """Percent of each shown name in the shown total (0 when the total is 0)."""
    total = F.sum("unidades").over(Window.partitionBy())
    pct = F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("unidades").cast("double") / total.cast("double")
    )
    return volumen.select("nombre_categoria", "unidades", pct.alias("porcentaje"))


def actividad_dia_semana(por_dia: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    orden = calendar.weekday_order(F.col("fecha"))
    return (
        por_dia.where(f.days())
        .groupBy(orden.alias("orden"))
        .agg(F.sum("n_transacciones").alias("n_transacciones"))
        .select("orden", calendar.weekday_label_es(F.col("orden")).alias("dia_semana"), "n_transacciones")
        .orderBy("orden")
    )


def actividad_dia_mes(por_dia: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return (
        por_dia.where(f.days())
        .groupBy("dia_semana", "mes")
        .agg(F.sum("n_transacciones").alias("n_transacciones"))
    )


def heatmap_actividad(por_dia: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Weekday x month grid over the weekdays and months present, zeros filled.

    The grid is built without a join: per weekday the present months are
    taken from a window over the at most 84 (weekday, month) cells.
    """
    cells = (
        por_dia.where(f.days())
        .groupBy(calendar.weekday_order(F.col("fecha")).alias("orden"), "mes")
        .agg(F.sum("n_transacciones").alias("n"))
    )
    months = F.array_sort(F.collect_set("mes").over(Window.partitionBy()))
    per_day = (
        cells.select("orden", "mes", "n", months.alias("meses"))
        .groupBy("orden")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("mes", "n"))).alias("por_mes"),
            F.first("meses").alias("meses"),
        )
    )
    grid = per_day.select("orden", "por_mes", F.explode("meses").alias("mes"))
    return grid.select(
        "orden",
        calendar.weekday_label_es(F.col("orden")).alias("dia_semana"),
        "mes",
        calendar.month_label_es(F.col("mes")).alias("mes_label"),
        F.coalesce(F.col("por_mes")[F.col("mes")], F.lit(0)).cast("bigint").alias("n_transacciones"),
    ).orderBy("orden", "mes")


def _fences(q: Column, lo: Column, hi: Column) -> list[Column]:
    q1, med, q3 = q[0], q[1], q[2]
    iqr = q3 - q1
    return [
        F.greatest(lo.cast("double"), q1 - 1.5 * iqr).alias("minimo"),
        q1.alias("q1"),
        med.alias("mediana"),
        q3.alias("q3"),
        F.least(hi.cast("double"), q3 + 1.5 * iqr).alias("maximo"),
    ]


def _quartiles(col: str, approximate: bool) -> Column:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if approximate:
        # Rank error at most n / 10000, well inside 1 % of n.
        return F.percentile_approx(col, probs, 10000).cast("array<double>")
    # Exact, interpolating at p * (n - 1); the aggregation buffer holds one
    # count per distinct basket size, so it stays small for a hot client.
    return F.percentile(col, probs)


def boxplot_cliente(por_tx: DataFrame, f: DashboardFilter = DEFAULT_FILTER, n: int = 20,
                    approximate: bool = False) -> DataFrame:
    """Basket-size box statistics of the n clients with most units."""
    passing = por_tx.where(f.days()).select("id_cliente", "cantidad")
    top = (
        passing.groupBy("id_cliente")
        .agg(F.sum("cantidad").alias("u"))
        .orderBy(F.col("u").desc(), F.col("id_cliente").asc())
        .limit(n)
        .select("id_cliente")
    )
    # ``top`` has at most n rows, so broadcasting it is bounded by n.
    stats = (
        passing.join(F.broadcast(top), "id_cliente", "left_semi")
        .groupBy("id_cliente")
        .agg(
            _quartiles("cantidad", approximate).alias("q"),
            F.min("cantidad").alias("lo"),
            F.max("cantidad").alias("hi"),
        )
    )
    return stats.select(
        "id_cliente",
        F.concat(F.lit("C"), F.col("id_cliente").cast("string")).alias("nombre"),
        *_fences(F.col("q"), F.col("lo"), F.col("hi")),
    )


def box_stats(por_tx: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Basket-size box statistics over all passing tickets; no row when none."""
    stats = por_tx.where(f.days()).agg(
        F.count(F.lit(1)).alias("n"),
        _quartiles("cantidad", False).alias("q"),
        F.min("cantidad").alias("lo"),
        F.max("cantidad").alias("hi"),
    )
    return stats.where(F.col("n") > 0).select("n", *_fences(F.col("q"), F.col("lo"), F.col("hi")))


def heatmap_correlacion(por_cliente: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Pearson matrix of the four client features in long form (16 rows).

    All pairwise correlations come from one aggregate pass. No rows when
    fewer than 3 clients pass or a feature is constant.
    """
    clients = por_cliente.where(f.clients()).select(
        *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES]
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]]
    aggs += [
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(f"r_{a}__{b}")
        for a, b in pairs
    ]
    row = clients.agg(*aggs)

    def value(a: str, b: str) -> Column:
        if a == b:
            return F.lit(1.0)
        key = f"r_{a}__{b}" if FEATURES.index(a) < FEATURES.index(b) else f"r_{b}__{a}"
        return F.nanvl(F.col(key), F.lit(0.0))

    cells = F.array(
        *[
            F.struct(F.lit(a).alias("fila"), F.lit(b).alias("columna"), value(a, b).alias("valor"))
            for a in FEATURES
            for b in FEATURES
        ]
    )
    ok = (F.col("n") >= 3)
    for c in FEATURES:
        ok = ok & (F.col(f"sd_{c}") > 0)
    return row.where(ok).select(F.inline(cells))


def clients_in_range(por_cliente: DataFrame, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return por_cliente.where(f.clients())
