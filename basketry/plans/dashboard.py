"""Dashboard jobs: each takes ``(spark, data_dir)`` and an optional filter.

They read the built tables (making those first that are missing) and apply the
store and date filter; :func:`dashboard_payload` returns all ten result sets
of one filter together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import aggregates
from basketry.operators import dashboard as ops
from basketry.operators.dashboard import DEFAULT_FILTER, DashboardFilter
from basketry.plans.build import Warehouse, ensure_warehouse


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return ensure_warehouse(spark, data_dir)


def kpis(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    wh = _wh(spark, data_dir)
    return ops.kpis(wh.read("por_dia"), wh.read("por_cliente"), f)


def approx_kpis(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    wh = _wh(spark, data_dir)
    return ops.kpis(wh.read("por_dia"), wh.read("por_cliente"), f, approximate=True)


def top_categorias(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.top_categorias(_wh(spark, data_dir).read("por_categoria"), f)


def top_clientes(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.top_clientes(_wh(spark, data_dir).read("por_cliente"), f)


def serie_dia(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.serie_dia(_wh(spark, data_dir).read("por_dia"), f)


def serie_semana(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    wh = _wh(spark, data_dir)
    return ops.serie_semana(wh.read("por_dia"), wh.read("por_semana"), f)


def categorias_volumen(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.categorias_volumen(_wh(spark, data_dir).read("por_categoria"), f)


def category_share(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.category_share(categorias_volumen(spark, data_dir, f))


def actividad_dia_semana(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.actividad_dia_semana(_wh(spark, data_dir).read("por_dia"), f)


def actividad_dia_mes(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.actividad_dia_mes(_wh(spark, data_dir).read("por_dia"), f)


def heatmap_actividad(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.heatmap_actividad(_wh(spark, data_dir).read("por_dia"), f)


def boxplot_cliente(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.boxplot_cliente(_wh(spark, data_dir).read("por_tx"), f)


def approx_boxplot_cliente(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.boxplot_cliente(_wh(spark, data_dir).read("por_tx"), f, approximate=True)


def box_stats(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.box_stats(_wh(spark, data_dir).read("por_tx"), f)


def heatmap_correlacion(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.heatmap_correlacion(_wh(spark, data_dir).read("por_cliente"), f)


def clients_in_range(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    return ops.clients_in_range(_wh(spark, data_dir).read("por_cliente"), f)


def client_metrics_in_range(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Client metrics from the tickets inside the filter only."""
    tickets = _wh(spark, data_dir).read("tickets").where(f.days())
    return aggregates.client_table(tickets)


# The ten result sets of the dashboard, in the order it shows them.
PAYLOAD_SECTIONS = [
    "kpis",
    "top_categorias",
    "top_clientes",
    "actividad_dia_semana",
    "categorias_volumen",
    "serie_tiempo_dia",
    "serie_tiempo_semana",
    "boxplot_cliente",
    "heatmap_correlacion",
    "heatmap_actividad",
]


def dashboard_sections(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> dict[str, DataFrame]:
    wh = _wh(spark, data_dir)
    por_dia, por_cliente = wh.read("por_dia"), wh.read("por_cliente")
    por_categoria, por_tx = wh.read("por_categoria"), wh.read("por_tx")
    return {
        "kpis": ops.kpis(por_dia, por_cliente, f),
        "top_categorias": ops.top_categorias(por_categoria, f),
        "top_clientes": ops.top_clientes(por_cliente, f),
        "actividad_dia_semana": ops.actividad_dia_semana(por_dia, f),
        "categorias_volumen": ops.categorias_volumen(por_categoria, f),
        "serie_tiempo_dia": ops.serie_dia(por_dia, f),
        "serie_tiempo_semana": ops.serie_semana(por_dia, wh.read("por_semana"), f),
        "boxplot_cliente": ops.boxplot_cliente(por_tx, f),
        "heatmap_correlacion": ops.heatmap_correlacion(por_cliente, f),
        "heatmap_actividad": ops.heatmap_actividad(por_dia, f),
    }


def dashboard_payload(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """One row per result set: seccion, filas and datos (the rows as JSON).

    Every section is bounded by the filter's calendar or a top-k, so
    gathering a section's rows into one JSON value stays small.
    """
    parts = []
    for i, (name, df) in enumerate(dashboard_sections(spark, data_dir, f).items()):
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("filas"),
                F.to_json(F.collect_list(F.struct(*df.columns))).alias("datos"),
            ).select(
                F.lit(i + 1).alias("orden"), F.lit(name).alias("seccion"), "filas", "datos"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
