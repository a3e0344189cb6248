"""Upload ingestion jobs: infer the store, validate, accept or quarantine,
append, and rebuild everything from the enlarged store data.

Accepted upload lines are written to an ``appended`` table, partitioned by
store file, and :func:`data_with_uploads` is the data folder that shows them
behind the original lines: every other job can run on it. Refused uploads go
whole to a ``quarantine`` table; the capped error lists to ``errors``. All of it
lives in an ingest folder under the session's work folder, keyed by the inputs,
and each run rewrites its own tables, so running a job twice gives the same
result.
"""

from __future__ import annotations

import threading
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import messages, validation as v
from basketry.operators.dashboard import DEFAULT_FILTER, DashboardFilter
from basketry.plans.build import build_aggregates, code_version, warehouse_for
from basketry.session import work_root
from basketry.sources import fs, tables
from basketry.sources.store_data import open_view


class StoredChecks:
    """The validation results of a data folder, computed once and stored in
    the ingest folder; later jobs read the stored tables.

    Each stage reads the stored output of the stage before it, so no part
    of the chain is computed twice.
    """

    TABLES = ("inferred", "checked", "report", "errors", "accepted")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.uploads = tables.upload_lines(spark, data_dir)
        self.files = open_view(spark, data_dir).file_table(spark)
        folder = f"{ingest_folder(spark, data_dir)}/checks"
        marker = f"{folder}/_CHECKS_SUCCESS"

        def stored(name: str, df: DataFrame | None) -> DataFrame:
            if df is not None:
                df.write.mode("overwrite").parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        with _upload_checks_lock:
            build = not fs.exists(spark, marker)
            if build:
                registered = v.registered_stores(spark, tables.store_registry(spark, data_dir), self.files)
            self.inferred = stored("inferred", v.infer_store(self.uploads, registered) if build else None)
            self.checked = stored(
                "checked", v.validate_lines(self.uploads, self.inferred) if build else None
            )
            self.report = stored(
                "report", v.validation_report(self.inferred, self.checked) if build else None
            )
            self.errors = stored(
                "errors", v.validation_error_list(self.inferred, self.checked, self.report) if build else None
            )
            self.accepted = stored("accepted", v.accepted_lines(self.uploads, self.report) if build else None)
            if build:
                fs.write_text(spark, marker, "ok")


_upload_checks_lock = threading.Lock()


def _upload_checks(spark: SparkSession, data_dir: str) -> StoredChecks:
    return StoredChecks(spark, data_dir)


def ingest_folder(spark: SparkSession, data_dir: str) -> str:
    key = fs.fingerprint(
        spark,
        [tables.table_path(data_dir, t) for t in ("ticket_text", "upload_lines", "store_registry")],
    )
    return f"{work_root(spark)}/ingest/{code_version()}-{key}"


def infer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store of each upload, or the reason it is refused before line checks."""
    return _upload_checks(spark, data_dir).inferred.select("upload_id", "tienda", "estado", "tiendas")


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error codes of every non-blank line of uploads whose store is known."""
    return _upload_checks(spark, data_dir).checked.select("upload_id", "line_no", "n", "errores")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upload_checks(spark, data_dir).report


def validation_error_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upload_checks(spark, data_dir).errors


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of refused uploads; written to the ingest quarantine table."""
    c = _upload_checks(spark, data_dir)
    q = v.quarantine_lines(c.uploads, c.checked, c.report, c.errors)
    path = f"{ingest_folder(spark, data_dir)}/quarantine"
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upload_checks(spark, data_dir).accepted


def append_store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines numbered after their store file's last line, appended
    to the store data (the ``appended`` table, partitioned by file)."""
    c = _upload_checks(spark, data_dir)
    rows = v.append_positions(c.accepted, c.files)
    path = f"{ingest_folder(spark, data_dir)}/appended"
    rows.write.mode("overwrite").partitionBy("source_file").parquet(path)
    return spark.read.parquet(path).select("source_file", "line_no", "value", "upload_id")


def appended_per_upload(appended: DataFrame) -> DataFrame:
    """Number of lines appended per upload."""
    return appended.groupBy("upload_id").agg(F.count(F.lit(1)).alias("agregadas"))


def ingest_store_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload, append accepted ones, quarantine refused ones,
    keep the capped error lists; one summary row per upload."""
    c = _upload_checks(spark, data_dir)
    folder = ingest_folder(spark, data_dir)
    c.errors.write.mode("overwrite").parquet(f"{folder}/errors")
    quarantine_lines(spark, data_dir)
    appended = append_store_lines(spark, data_dir)
    counts = appended_per_upload(appended)
    return c.report.join(counts, "upload_id", "left").select(
        "upload_id",
        "tienda",
        "ok",
        "lineas_validas",
        "lineas_totales",
        "n_errores",
        F.coalesce(F.col("agregadas"), F.lit(0)).cast("bigint").alias("agregadas"),
    )


def data_with_uploads(spark: SparkSession, data_dir: str) -> str:
    """Data folder that shows the accepted uploads behind the original lines."""
    folder = ingest_folder(spark, data_dir)
    if not fs.exists(spark, f"{folder}/appended/_SUCCESS"):
        append_store_lines(spark, data_dir)
    return open_view(spark, data_dir).with_lines(spark, f"{folder}/appended").save(spark, f"{folder}/data")


def reprocess_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted uploads, rebuild every table with force from the
    enlarged store data, retrain the models; returns the run summary."""
    from basketry.plans.models import train_models_on

    ingest_store_upload(spark, data_dir).collect()
    enlarged = data_with_uploads(spark, data_dir)
    wh = warehouse_for(spark, enlarged)
    build_aggregates(spark, enlarged, force=True, warehouse=wh)
    train_models_on(spark, wh, force=True)
    return wh.read("meta")


def dashboard_after_uploads(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Append the accepted uploads, rebuild the tables and return the figures of
    all ten dashboard result sets over the enlarged data."""
    from basketry.plans.figures import dashboard_figures

    ingest_store_upload(spark, data_dir).collect()
    enlarged = data_with_uploads(spark, data_dir)
    build_aggregates(spark, enlarged)
    return dashboard_figures(spark, enlarged, f)


def validation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error list of every refused upload as messages for its sender."""
    c = _upload_checks(spark, data_dir)
    return messages.validation_messages(c.errors, c.inferred, c.report, c.checked)
