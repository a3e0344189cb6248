"""Batch jobs over one data folder, each returning a DataFrame.

Every job takes ``(spark, data_dir)``. Jobs over the built tables read them
from the warehouse, which makes missing ones first; the source-level
jobs (parsing, dimensions) run straight from the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import text
from basketry.operators import aggregates, insights, parse
from basketry.operators.tickets import CATEGORY_ID_STORES
from basketry.plans import build
from basketry.plans.pipeline import pipeline
from basketry.sources import tables


def parse_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable store-file lines as typed tickets with id source_file:line_no."""
    return parse.parse_ticket_lines(pipeline(spark, data_dir).raw_lines)


def batch_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build's quarantine: non-blank lines that gave no ticket, with reason."""
    return build.ensure_warehouse(spark, data_dir).read("quarantine")


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name for each category id 1..50."""
    return pipeline(spark, data_dir).categories


def dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU -> first valid category in catalog order."""
    return pipeline(spark, data_dir).sku_map


def build_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise every table (unless already built); row count per table."""
    return build.build_aggregates(spark, data_dir)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build.ensure_warehouse(spark, data_dir).read(name)


def ticket_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit fact table (one row per sold unit)."""
    return _table(spark, data_dir, "lines")


def ticket_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per (ticket, category), as written by the build."""
    return _table(spark, data_dir, "ticket_category_units")


def por_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "por_tx")


def canastas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "canastas")


def por_dia(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "por_dia")


def por_semana(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "por_semana")


def por_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "por_categoria")


def por_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "por_cliente")


def meta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "meta")


def store_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, units and distinct clients per store, all data."""
    return aggregates.store_distribution(_table(spark, data_dir, "por_cliente"))


def avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.avg_basket_size(_table(spark, data_dir, "por_tx"))


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest dates over all stores."""
    return aggregates.peak_days(_table(spark, data_dir, "por_dia"))


def valley_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quietest dates over all stores."""
    return aggregates.valley_days(_table(spark, data_dir, "por_dia"))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who come back, by month of their first ticket and months since."""
    return insights.client_retention(_table(spark, data_dir, "por_tx"))


def items_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold that no table counts, as the catalogue gives them no category."""
    p = pipeline(spark, data_dir)
    tickets = parse.parse_ticket_lines(p.raw_lines).where(~F.col("id_tienda").isin(list(CATEGORY_ID_STORES)))
    listed = tables.product_catalog(spark, data_dir).where("row_no != 1")
    return insights.items_without_category(
        tickets, p.sku_map, listed.select(text.parse_int(F.col("sku"), "bigint").alias("id_producto"))
    )


def forecast_store_tickets(spark: SparkSession, data_dir: str, lo: dt.date = dt.date(2024, 6, 3)) -> DataFrame:
    """Daily tickets of each store for four weeks from a date on, next to the real ones."""
    return insights.forecast_store_tickets(_table(spark, data_dir, "por_dia"), lo)
