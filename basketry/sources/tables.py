"""Readers for the input tables of a data folder.

A data folder holds one Parquet table per input: the raw lines of the store
files (``ticket_text``), the product catalog, the category names, the custom
store registry, store requests and uploaded ticket files. Readers select only
the columns the jobs use so that Parquet column pruning applies. A folder may also
be a view of changed store data; see :mod:`basketry.sources.store_data`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.store_data import saved_view


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, or as a view of changed store data shows it."""
    view = saved_view(spark, data_dir)
    if view is None:
        return spark.read.parquet(table_path(data_dir, name))
    if name == "ticket_text":
        return view.lines(spark)
    if name == "store_registry" and view.registry:
        return spark.read.parquet(view.registry)
    return read_table(spark, view.base, name)


def ticket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store-file lines: source_file, line_no, value."""
    return read_table(spark, data_dir, "ticket_text").select("source_file", "line_no", "value")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product file rows as written: row_no, sku, categoria (text)."""
    return read_table(spark, data_dir, "product_catalog").select("row_no", "sku", "categoria")


def category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_names").select(
        "id_categoria", "nombre_categoria"
    )


def store_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_registry").select("id_tienda", "nombre")


def store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_requests").select(
        "request_id", "requested_at", "action", "id_tienda", "nombre"
    )


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines").select(
        "upload_id", "file_name", "target_store", "received_at", "line_no", "value"
    )


def recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_requests").select(
        "request_id", "id_cliente", "tiendas", "fecha_min", "fecha_max"
    )
