"""Store administration jobs over the registry, the requests and the files.

A store "has a file" when the ticket data holds rows of ``{id}_Tran.csv``.
Jobs that change the registry write the new registry (and, for the request
log, the files created and removed) to a folder under the work folder; the
inputs stay untouched, so that a repeated job gives the same result. Jobs that
remove stores also leave a view of the data without them, a data folder that every
other job can read (``data_after_delete``, ``data_after_requests``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import stores as ops
from basketry.operators import validation as v
from basketry.operators.parse import dedupe_stored_lines
from basketry.plans.build import code_version
from basketry.session import work_root
from basketry.sources import fs, tables
from basketry.sources.store_data import open_view


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_view(spark, data_dir).file_table(spark)


def admin_folder(spark: SparkSession, data_dir: str) -> str:
    key = fs.fingerprint(
        spark,
        [tables.table_path(data_dir, t) for t in ("ticket_text", "store_registry", "store_requests")],
    )
    return f"{work_root(spark)}/stores/{code_version()}-{key}"


def data_after_delete(spark: SparkSession, data_dir: str) -> str:
    """Data folder that ``remove_stores`` leaves."""
    return f"{admin_folder(spark, data_dir)}/data_after_delete"


def data_after_requests(spark: SparkSession, data_dir: str) -> str:
    """Data folder that ``apply_store_requests`` leaves."""
    return f"{admin_folder(spark, data_dir)}/data_after_requests"


def _file_names(stores: DataFrame) -> set[str]:
    """Store files of a handful of requests."""
    return {r.source_file for r in stores.select(v.store_file_name(F.col("id_tienda")).alias("source_file")).collect()}


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.list_stores(spark, tables.store_registry(spark, data_dir), _files(spark, data_dir))


def prune_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry without stores whose file is gone; written back."""
    pruned = ops.prune_registry(tables.store_registry(spark, data_dir), _files(spark, data_dir))
    path = f"{admin_folder(spark, data_dir)}/registry_pruned"
    pruned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id_tienda", "nombre")


def register_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.register_stores(
        tables.store_requests(spark, data_dir),
        tables.store_registry(spark, data_dir),
        _files(spark, data_dir),
    )


def remove_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge delete requests; the accepted ones are recorded as removed store
    files, and the view left behind lacks their registry rows and tickets."""
    judged = ops.remove_stores(tables.store_requests(spark, data_dir), tables.store_registry(spark, data_dir))
    folder = admin_folder(spark, data_dir)
    removed = judged.where("ok").select("id_tienda", v.store_file_name(F.col("id_tienda")).alias("source_file"))
    removed.write.mode("overwrite").parquet(f"{folder}/removed_by_delete")
    registry = tables.store_registry(spark, data_dir).join(
        removed.select(F.col("id_tienda").cast("int").alias("id_tienda")), "id_tienda", "left_anti"
    )
    registry.write.mode("overwrite").parquet(f"{folder}/registry_after_delete")
    view = open_view(spark, data_dir).without(_file_names(spark.read.parquet(f"{folder}/removed_by_delete")))
    replace(view, registry=f"{folder}/registry_after_delete").save(spark, data_after_delete(spark, data_dir))
    return judged


def apply_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests in time order; write the final registry and a view of
    the data with created files, empty, and without the tickets of removed ones.

    A store created again after its removal starts without tickets.
    """
    replay = ops.apply_store_requests(
        tables.store_requests(spark, data_dir),
        tables.store_registry(spark, data_dir),
        _files(spark, data_dir),
    )
    folder = admin_folder(spark, data_dir)
    replay.write.mode("overwrite").parquet(f"{folder}/replay")
    done = spark.read.parquet(f"{folder}/replay")
    last = done.groupBy("id_tienda").agg(
        F.max_by(F.struct("registered", "has_file", "nombre"), F.struct("requested_at", "request_id")).alias("s")
    )
    # The final state of stores with requests replaces their initial state.
    # Created ids may exceed INT, so the written registry keys are BIGINT.
    untouched = tables.store_registry(spark, data_dir).select(
        F.col("id_tienda").cast("bigint").alias("id_tienda"), "nombre"
    ).join(last.select("id_tienda"), "id_tienda", "left_anti")
    final_registry = untouched.unionByName(
        last.where("s.registered").select("id_tienda", F.col("s.nombre").alias("nombre"))
    )
    final_registry.write.mode("overwrite").parquet(f"{folder}/registry")
    removed = _file_names(done.where("ok AND action = 'delete'"))
    created = _file_names(last.where("s.has_file").join(done.where("ok AND action = 'create'"), "id_tienda", "left_semi"))
    view = open_view(spark, data_dir).without(removed).with_empty(created)
    replace(view, registry=f"{folder}/registry").save(spark, data_after_requests(spark, data_dir))
    return done.select("request_id", "action", "id_tienda", "ok", "errores")


def replayed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that ``apply_store_requests`` replayed, with its store's state after it."""
    return spark.read.parquet(f"{admin_folder(spark, data_dir)}/replay")


def store_data_after_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-file lines left after all requests, rows loaded twice counted once."""
    apply_store_requests(spark, data_dir)
    return dedupe_stored_lines(tables.ticket_text(spark, data_after_requests(spark, data_dir)))
