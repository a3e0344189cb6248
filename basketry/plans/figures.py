"""Result sets as plain figures: one row per value, whatever the result set.

A row names the result set (``seccion``), the key of its row (``clave``), the
column (``campo``) and the value (``valor``), so figures of different shapes fit
into one table that a report or a comparison can read.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from basketry.operators.dashboard import DEFAULT_FILTER, DashboardFilter
from basketry.operators.segmentation import TooFewClients
from basketry.plans import batch, dashboard, models
from basketry.plans.build import ensure_warehouse
from basketry.sources import fs

#: Key columns of the dashboard's result sets.
DASHBOARD_KEYS = {
    "kpis": [],
    "top_categorias": ["id_categoria"],
    "top_clientes": ["id_cliente"],
    "actividad_dia_semana": ["orden"],
    "categorias_volumen": ["nombre_categoria"],
    "serie_dia": ["fecha"],
    "serie_semana": ["anio_semana"],
    "boxplot_cliente": ["id_cliente"],
    "heatmap_correlacion": ["fila", "columna"],
    "heatmap_actividad": ["orden", "mes"],
}


def as_figures(name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per row and numeric column outside the key."""
    numbers = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    cells = [F.struct(F.lit(c).alias("campo"), F.col(c).cast("double").alias("valor")) for c in numbers]
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    return rows.select(F.lit(name).alias("seccion"), key.alias("clave"), F.inline(F.array(*cells)))


def dashboard_figures(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """All ten dashboard result sets of one filter."""
    parts = [as_figures(name, getattr(dashboard, name)(spark, data_dir, f), keys) for name, keys in DASHBOARD_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


#: Key columns of the report's result sets over all data.
REPORT_KEYS = {
    "store_distribution": ["id_tienda"],
    "peak_days": ["fecha"],
    "valley_days": ["fecha"],
}


def report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of the analysis report: every store and date passes.

    They are also written as one JSON file beside the tables, together with the
    profiles of the customer segments.
    """
    wh = ensure_warehouse(spark, data_dir)
    meta = wh.read("meta")
    row = meta.first()
    everything = DashboardFilter(tuple(row.tiendas), row.fecha_min or dt.date.min, row.fecha_max or dt.date.max)
    shown = ["kpis", "top_categorias", "top_clientes", "actividad_dia_semana", "heatmap_actividad", "boxplot_cliente", "heatmap_correlacion"]
    parts = [as_figures("meta_summary", meta, []), as_figures("rules_meta", models.rules_meta(spark, data_dir), [])]
    parts += [as_figures(n, getattr(dashboard, n)(spark, data_dir, everything), DASHBOARD_KEYS[n]) for n in shown]
    parts += [as_figures(n, getattr(batch, n)(spark, data_dir), keys) for n, keys in REPORT_KEYS.items()]
    path = wh.path("report")
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(path)
    figures = spark.read.parquet(path)
    try:
        profiles = [r.asDict() for r in models.cluster_profiles(spark, data_dir).collect()]
    except TooFewClients:
        profiles = []
    # Every result set is a top list or bounded by stores and the calendar.
    content = {"figures": [r.asDict() for r in figures.collect()], "segments": profiles}
    fs.write_text(spark, wh.path("report.json"), json.dumps(content, ensure_ascii=False))
    return figures
