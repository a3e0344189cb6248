"""Readers for the original store files, giving the same tables as the
Parquet inputs: ticket lines with their file and line number, the category
file, the product file and the custom store registry (JSON).

Line numbers are computed without a global ordering. A text split is read
by one task from start to end, so its lines get consecutive row ids; per
(file, split start) the first row id and the line count are aggregated, a
window over the few splits of each file turns counts into offsets, and the
offsets are joined back. No file is ever read by a single task as a whole.
A large file may also be a folder of that name, with its lines in part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the text files (blank ones included) as source_file
    (file name without folder), line_no (1-based) and value. Part files of a
    folder are one file of the folder's name, in the order of their own names.

    Line breaks may be LF or CRLF; the parsers strip any white space left
    around a line.
    """
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    in_parts = name.startswith("part-")
    raw = spark.read.text(paths).select(
        "value",
        path.alias("_path"),
        F.when(in_parts, F.regexp_replace(path, "/[^/]*$", "")).otherwise(path).alias("_file"),
        F.when(in_parts, F.element_at(F.split(path, "/"), -2)).otherwise(name).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    splits = raw.groupBy("_file", "_path", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_file").orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(F.broadcast(offsets), ["_path", "_block"]).select(  # one row a split
        "source_file",
        (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def read_ticket_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*_Tran.csv`` files of a folder as (source_file, line_no, value)."""
    return numbered_lines(spark, f"{folder.rstrip('/')}/*_Tran.csv")


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """``id|name`` lines without header -> (id_categoria, nombre_categoria)."""
    fields = F.split(F.col("value"), r"\|", 2)
    return (
        spark.read.text(path)
        .where(F.trim("value") != "")
        .select(
            F.trim(F.get(fields, 0)).try_cast("int").alias("id_categoria"),
            F.regexp_replace(F.get(fields, 1), "\r$", "").alias("nombre_categoria"),
        )
        .where(F.col("id_categoria").isNotNull())
    )


def read_product_file(spark: SparkSession, path: str) -> DataFrame:
    """``sku|categoria`` lines, first one a header -> (row_no, sku, categoria)
    as written, row_no being the line position in the file."""
    lines = numbered_lines(spark, path)
    fields = F.split(F.regexp_replace(F.col("value"), "\r$", ""), r"\|", -1)
    return lines.select(
        F.col("line_no").alias("row_no"),
        F.get(fields, 0).alias("sku"),
        F.get(fields, 1).alias("categoria"),
    )


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """``{"custom": {"<id>": {"nombre": "<text>"}}}`` -> (id_tienda, nombre)."""
    doc = spark.read.schema("custom map<string, struct<nombre: string>>").json(path, multiLine=True)
    return doc.select(F.explode("custom").alias("id", "info")).select(
        F.col("id").try_cast("int").alias("id_tienda"), F.col("info.nombre").alias("nombre")
    )


def write_registry_file(registry: DataFrame, folder: str) -> None:
    """Write the registry back as one JSON document (the registry is a
    handful of rows, gathered into one map by a single aggregate)."""
    doc = registry.agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("id_tienda").cast("string"), F.struct(F.col("nombre").alias("nombre"))))
        ).alias("custom")
    )
    doc.coalesce(1).write.mode("overwrite").json(folder)
