"""First run from the store's own files: build every table from a folder of
raw ticket files, without converting them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.build import build_aggregates, warehouse_for
from basketry.session import work_root
from basketry.sources import fs
from basketry.sources.files import read_ticket_files
from basketry.sources.store_data import StoreView, open_view


def open_folder(spark: SparkSession, ticket_folder: str, data_dir: str) -> str:
    """Data folder that shows the ``*_Tran.csv`` files of a folder as its store data.

    The other tables (catalogue, names, registry) are those of ``data_dir``. A
    folder without ticket files is an error.
    """
    names = [name for name in fs.list_names(spark, ticket_folder) if name.endswith("_Tran.csv")]
    lines = read_ticket_files(spark, ticket_folder).groupBy("source_file").agg(F.max("line_no").alias("last"))
    files = {name: 0 for name in names} | {r.source_file: r.last for r in lines.collect()}
    key = fs.fingerprint(spark, [ticket_folder, data_dir])
    return StoreView(data_dir, files, text=ticket_folder).save(spark, f"{work_root(spark)}/folders/{key}")


def build_from_folder(spark: SparkSession, ticket_folder: str, data_dir: str) -> DataFrame:
    """Build all tables from the ticket files; lines, tickets, units and rejects per file.

    Other jobs run on the data folder that :func:`open_folder` returns.
    """
    folder = open_folder(spark, ticket_folder, data_dir)
    wh = warehouse_for(spark, folder)
    build_aggregates(spark, folder, warehouse=wh)
    name = F.regexp_extract("id_transaccion", "^(.*):", 1)
    sold = wh.read("por_tx").groupBy(name.alias("source_file")).agg(
        F.count(F.lit(1)).alias("n_transacciones"), F.sum("cantidad").alias("unidades")
    )
    refused = wh.read("quarantine").groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rechazadas"))
    # One row per store file on each side.
    files = open_view(spark, folder).file_table(spark).withColumnRenamed("line_no", "lineas")
    counts = files.join(sold, "source_file", "left").join(refused, "source_file", "left")
    return counts.na.fill(0)
