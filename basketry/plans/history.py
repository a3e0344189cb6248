"""Replay the whole operating history of the stores.

Requests to create and delete stores and uploaded ticket files take effect in
order of time. Requests never depend on uploads, so they are replayed first.
Each upload is then judged by the registry as it was on its arrival, and its
lines count unless its store was deleted later. No step goes through the events
one at a time: uploads meet the requests of their store in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.operators import history, validation as v
from basketry.operators.parse import dedupe_stored_lines
from basketry.plans import models, stores
from basketry.plans.build import code_version, ensure_warehouse
from basketry.session import work_root
from basketry.sources import fs, tables
from basketry.sources.store_data import open_view

_INPUTS = ("ticket_text", "upload_lines", "store_registry", "store_requests")


def history_folder(spark: SparkSession, data_dir: str) -> str:
    key = fs.fingerprint(spark, [tables.table_path(data_dir, t) for t in _INPUTS])
    return f"{work_root(spark)}/history/{code_version()}-{key}"


def data_after_history(spark: SparkSession, data_dir: str) -> str:
    """Data folder that ``replay_store_operations`` leaves."""
    return f"{history_folder(spark, data_dir)}/data"


def replay_store_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store files left after all requests and uploads, with their contents.

    Writes the final registry, the appended lines and the quarantine of refused
    uploads, then builds all tables and trains the models over the store data
    that is left. The result has one row per store file, empty ones included.
    """
    folder = history_folder(spark, data_dir)

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    at_first = v.registered_stores(spark, tables.store_registry(spark, data_dir),
                                   open_view(spark, data_dir).file_table(spark))
    stores.apply_store_requests(spark, data_dir)
    replay = stores.replayed_requests(spark, data_dir)
    view = open_view(spark, stores.data_after_requests(spark, data_dir))

    uploads = tables.upload_lines(spark, data_dir)
    once_open = replay.where("registered AND has_file").select(F.col("id_tienda").try_cast("int").alias("id_tienda"))
    ever = at_first.unionByName(once_open.where("id_tienda IS NOT NULL")).distinct()
    inferred = stored("inferred", v.infer_store(uploads, ever))
    received = uploads.groupBy("upload_id").agg(F.min("received_at").alias("received_at"))
    arrivals = stored("arrivals", history.registered_at_arrival(
        inferred.select("upload_id", "tienda").join(received, "upload_id"), replay, at_first))
    judged = stored("judged", history.refuse_unregistered(inferred, arrivals))
    checked = stored("checked", v.validate_lines(uploads, judged))
    report = stored("report", v.validation_report(judged, checked))
    errors = stored("errors", v.validation_error_list(judged, checked, report))
    stored("quarantine", v.quarantine_lines(uploads, checked, report, errors))

    lasting = v.per_upload(arrivals.where("NOT borrada").select("upload_id"))
    accepted = v.accepted_lines(uploads, report).join(lasting, "upload_id", "left_semi")
    appended = stored("appended", v.append_positions(accepted, view.file_table(spark)))
    view = view.with_lines(spark, f"{folder}/appended")
    left = view.save(spark, data_after_history(spark, data_dir))

    models.prepare_models(spark, left)
    return history.store_file_summary(
        view.file_table(spark), dedupe_stored_lines(tables.ticket_text(spark, left)), appended,
        ensure_warehouse(spark, left).read("por_tx"), tables.store_registry(spark, left),
    )
