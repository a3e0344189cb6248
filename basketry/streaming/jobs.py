"""Structured Streaming jobs: ingest uploads as they arrive, keep the daily
and client tables current, and drop re-delivered uploads.

Every job is a ``readStream`` -> ``foreachBatch`` query with a checkpoint:
progress and streaming state survive a stop, and each micro-batch writes
its output under its batch id (see :mod:`basketry.streaming.state`), so a
retried batch replaces rather than repeats its effect. The ``run_*``
functions take any streaming DataFrame, so files landing in a folder work
the same as a table read as a stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import aggregates, tickets, validation as v
from basketry.operators.ranking import running_total
from basketry.plans.build import code_version, ensure_warehouse
from basketry.plans.pipeline import pipeline
from basketry.session import work_root
from basketry.sources import fs, tables
from basketry.sources.store_data import ViewLog, open_view
from basketry.streaming.state import BatchOutput, VersionedState, stream_source

ACCEPTED_SCHEMA = "upload_id bigint, tienda int, line_no int, received_at timestamp, linea string"
CLIENT_COLUMNS = [
    "id_tienda", "id_cliente", "n_transacciones", "unidades", "n_categorias",
    "fecha_min", "fecha_max", "dias_activos", "frecuencia_semanal",
]


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    key = fs.fingerprint(spark, [tables.table_path(data_dir, t) for t in
                                 ("ticket_text", "upload_lines", "store_registry", "product_catalog")])
    return f"{work_root(spark)}/streams/{name}-{code_version()}-{key}"


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep large streaming state on disk (RocksDB) unless the session has
    already chosen a state store other than the in-memory default."""
    current = spark.conf.get(STATE_STORE_KEY, None) or ""
    if current == "" or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _stored(spark: SparkSession, folder: str, name: str, batch_id: int, df: DataFrame) -> DataFrame:
    out = BatchOutput(spark, f"{folder}/checks/{name}")
    out.write(batch_id, df)
    return out.read_batch(batch_id)


def _validated(spark: SparkSession, batch: DataFrame, registered: DataFrame, folder: str, batch_id: int):
    """Stores, checked lines and verdicts of a micro-batch, each written before the
    next step reads it: every step reads the one before it several times."""
    inferred = _stored(spark, folder, "inferred", batch_id, v.infer_store(batch, registered))
    checked = _stored(spark, folder, "checked", batch_id, v.validate_lines(batch, inferred))
    report = _stored(spark, folder, "report", batch_id, v.validation_report(inferred, checked))
    return inferred, checked, report


# --- ingest_stream ------------------------------------------------------------


def append_batch(spark: SparkSession, log: ViewLog, batch_id: int, accepted: DataFrame) -> None:
    """Append a micro-batch's accepted lines to the store data.

    They are numbered after the last lines of the view before the batch, so a
    batch that runs again writes the same lines and the same view.
    """
    view = log.before(batch_id)
    part = f"{log.folder(batch_id)}/lines"
    v.append_positions(accepted, view.file_table(spark)).write.mode("overwrite").parquet(part)
    view.with_lines(spark, part).save(spark, log.folder(batch_id))


def run_ingest_stream(spark: SparkSession, uploads: DataFrame, registered: DataFrame, out_root: str,
                      checkpoint: str, store_data: ViewLog | None = None, available_now: bool = True):
    """Validate each arriving upload whole; accepted lines go to the store data and
    to ``<out_root>/accepted``, lines of refused uploads to ``<out_root>/quarantine``."""
    accepted_out = BatchOutput(spark, f"{out_root}/accepted")
    quarantine_out = BatchOutput(spark, f"{out_root}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            inferred, checked, report = _validated(spark, batch, registered, out_root, batch_id)
            errors = v.validation_error_list(inferred, checked, report)
            errors = _stored(spark, out_root, "errors", batch_id, errors)
            accepted_out.write(batch_id, v.accepted_lines(batch, report))
            if store_data:
                append_batch(spark, store_data, batch_id, accepted_out.read_batch(batch_id))
            quarantine_out.write(batch_id, v.quarantine_lines(batch, checked, report, errors))
        finally:
            batch.unpersist()

    return _run(uploads, process, checkpoint, available_now)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads, judged against the initial registry and files;
    the accepted lines once all input is processed."""
    folder = stream_folder(spark, data_dir, "ingest")
    registered = _registered(spark, data_dir)
    log = ViewLog(spark, f"{folder}/store_data", open_view(spark, data_dir))
    run_ingest_stream(
        spark, stream_source(spark, data_dir, "upload_lines"), registered, folder, f"{folder}/_checkpoint", log
    )
    return BatchOutput(spark, f"{folder}/accepted").read(ACCEPTED_SCHEMA).select(
        "upload_id", "tienda", "line_no", "received_at", "linea"
    )


def _registered(spark: SparkSession, data_dir: str) -> DataFrame:
    files = open_view(spark, data_dir).file_table(spark)
    reg = v.registered_stores(spark, tables.store_registry(spark, data_dir), files)
    # The registered-store set is the base stores plus the registry (a few
    # rows); keeping it as a local table spares every micro-batch a scan of
    # the ticket data.
    return spark.createDataFrame(reg.collect(), "id_tienda int")


# --- incremental_por_dia ---------------------------------------------------------


def _merge_daily(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    both = delta if previous is None else previous.unionByName(delta)
    return both.groupBy("fecha", "id_tienda").agg(
        F.sum("unidades").alias("unidades"), F.sum("n_transacciones").alias("n_transacciones")
    )


def run_incremental_por_dia(spark: SparkSession, data_dir: str, lines: DataFrame, state_root: str,
                            checkpoint: str, available_now: bool = True):
    """Fold arriving store-file lines into the daily table.

    Rows delivered twice (same file and line) are dropped by Spark's
    streaming deduplication, whose keys live in the checkpointed state
    store; no watermark, so late lines are never dropped.
    """
    state = VersionedState(spark, state_root)
    deduped = lines.dropDuplicates(["source_file", "line_no"])

    def process(batch: DataFrame, batch_id: int) -> None:
        p = pipeline(spark, data_dir, raw=batch)
        delta = aggregates.por_dia(p.tickets).select(
            "fecha", "id_tienda", "unidades", "n_transacciones"
        )
        base = state.committed_before(batch_id)
        previous = state.read(base) if base is not None else None
        state.write(batch_id, _merge_daily(previous, delta))

    return _run(deduped, process, checkpoint, available_now)


def incremental_por_dia(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table kept current from the streamed store-file lines."""
    folder = stream_folder(spark, data_dir, "por_dia")
    use_rocksdb_state_store(spark)
    run_incremental_por_dia(spark, data_dir, stream_source(spark, data_dir, "ticket_text"),
                            f"{folder}/state", f"{folder}/_checkpoint")
    latest = VersionedState(spark, f"{folder}/state").latest()
    if latest is None:
        latest = spark.createDataFrame([], "fecha date, id_tienda int, unidades bigint, n_transacciones bigint")
    return latest.select(
        "fecha", "id_tienda",
        F.col("unidades").cast("bigint").alias("unidades"),
        F.col("n_transacciones").cast("bigint").alias("n_transacciones"),
        F.month("fecha").alias("mes"),
        F.date_format("fecha", "EEEE").alias("dia_semana"),
    )


# --- incremental_por_cliente -------------------------------------------------------


def client_state(tickets_df: DataFrame) -> DataFrame:
    """Mergeable client state: counts, date range and the category set.

    The category set is gathered from distinct (store, client, category)
    rows, so it never exceeds 50 values whatever the client's volume.
    """
    totals = tickets_df.groupBy("id_tienda", "id_cliente").agg(
        F.count(F.lit(1)).alias("n_transacciones"),
        F.sum("cantidad").alias("unidades"),
        F.min("fecha").alias("fecha_min"),
        F.max("fecha").alias("fecha_max"),
    )
    cats = (
        tickets_df.select("id_tienda", "id_cliente", F.explode("categorias").alias("c"))
        .groupBy("id_tienda", "id_cliente")
        .agg(F.collect_set("c").alias("categorias"))
    )
    return totals.join(cats, ["id_tienda", "id_cliente"])


def merge_client_state(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two client states; each holds at most one row per client, so
    every group below merges at most two category arrays."""
    return previous.unionByName(delta).groupBy("id_tienda", "id_cliente").agg(
        F.sum("n_transacciones").alias("n_transacciones"),
        F.sum("unidades").alias("unidades"),
        F.min("fecha_min").alias("fecha_min"),
        F.max("fecha_max").alias("fecha_max"),
        F.array_distinct(F.flatten(F.collect_list("categorias"))).alias("categorias"),
    )


def client_table_from_state(state: DataFrame) -> DataFrame:
    dias = F.greatest(F.lit(1), F.datediff("fecha_max", "fecha_min") + 1).cast("int")
    return state.select(
        F.col("id_tienda").cast("int").alias("id_tienda"),
        F.col("id_cliente").cast("bigint").alias("id_cliente"),
        F.col("n_transacciones").cast("bigint").alias("n_transacciones"),
        F.col("unidades").cast("bigint").alias("unidades"),
        F.size("categorias").cast("bigint").alias("n_categorias"),
        "fecha_min",
        "fecha_max",
        dias.alias("dias_activos"),
    ).withColumn(
        "frecuencia_semanal",
        F.col("n_transacciones").cast("double") / (F.col("dias_activos").cast("double") / F.lit(7.0)),
    )


def run_incremental_por_cliente(spark: SparkSession, data_dir: str, uploads: DataFrame, registered: DataFrame,
                                initial: DataFrame, state_root: str, checkpoint: str, available_now: bool = True):
    """Merge the tickets of accepted uploads into the client state per batch."""
    state = VersionedState(spark, state_root)
    if state.committed_before(0) is None:
        state.write(-1, initial)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _, _, report = _validated(spark, batch, registered, state_root, batch_id)
            accepted = v.accepted_lines(batch, report)
            raw = accepted.select(
                F.col("upload_id").cast("string").alias("source_file"),
                F.col("line_no").cast("bigint").alias("line_no"),
                F.col("linea").alias("value"),
            )
            p = pipeline(spark, data_dir, raw=raw)
            delta = client_state(p.tickets)
            previous = state.read(state.committed_before(batch_id))
            state.write(batch_id, merge_client_state(previous, delta))
        finally:
            batch.unpersist()

    return _run(uploads, process, checkpoint, available_now)


def incremental_por_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client table after merging every accepted upload into it."""
    folder = stream_folder(spark, data_dir, "por_cliente")
    wh = ensure_warehouse(spark, data_dir)
    initial = client_state(wh.read("tickets"))
    run_incremental_por_cliente(spark, data_dir, stream_source(spark, data_dir, "upload_lines"),
                                _registered(spark, data_dir), initial, f"{folder}/state", f"{folder}/_checkpoint")
    return client_table_from_state(VersionedState(spark, f"{folder}/state").latest())


# --- dedup_ingest ------------------------------------------------------------------


def upload_fingerprints(accepted: DataFrame) -> DataFrame:
    """Content key of each accepted upload: its store, line count and two
    independent 64-bit hashes summed over (rank, line) pairs. Equal ordered
    line lists give equal keys; no upload's lines are gathered in one place."""
    ranked = running_total(accepted.withColumn("_one", F.lit(1)), ["upload_id"], "line_no", "_one", "_rank")

    def h(seed: int):
        return F.xxhash64(F.lit(seed), F.col("_rank"), F.col("linea")).cast("decimal(20,0)")

    return ranked.groupBy("upload_id", "tienda").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h(17)).alias("h1"),
        F.sum(h(29)).alias("h2"),
    )


def run_dedup_ingest(spark: SparkSession, uploads: DataFrame, registered: DataFrame, out_root: str,
                     checkpoint: str, store_data: ViewLog | None = None, available_now: bool = True):
    """Append only first deliveries to the store data; remembered fingerprints are a versioned
    state table, so restarts keep them."""
    out = BatchOutput(spark, f"{out_root}/first_deliveries")
    seen = VersionedState(spark, f"{out_root}/seen")
    key = ["tienda", "n_lines", "h1", "h2"]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _, _, report = _validated(spark, batch, registered, out_root, batch_id)
            accepted = v.accepted_lines(batch, report).persist(StorageLevel.MEMORY_AND_DISK)
            prints = upload_fingerprints(accepted)
            base = seen.committed_before(batch_id)
            new = prints
            if base is not None:
                new = prints.join(seen.read(base).select(*key), key, "left_anti")
            first = F.row_number().over(Window.partitionBy(*key).orderBy("received_at", "upload_id"))
            keep = new.withColumn("_r", first).where(F.col("_r") == 1).select("upload_id")
            out.write(batch_id, accepted.join(keep, "upload_id", "left_semi"))
            if store_data:
                append_batch(spark, store_data, batch_id, out.read_batch(batch_id))
            seen_rows = prints.select(*key)
            if base is not None:
                seen_rows = seen.read(base).select(*key).unionByName(seen_rows)
            seen.write(batch_id, seen_rows.distinct())
            accepted.unpersist()
        finally:
            batch.unpersist()

    return _run(uploads, process, checkpoint, available_now)


def dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploads without re-deliveries of the same content."""
    folder = stream_folder(spark, data_dir, "dedup")
    log = ViewLog(spark, f"{folder}/store_data", open_view(spark, data_dir))
    run_dedup_ingest(spark, stream_source(spark, data_dir, "upload_lines"), _registered(spark, data_dir),
                     folder, f"{folder}/_checkpoint", log)
    return BatchOutput(spark, f"{folder}/first_deliveries").read(ACCEPTED_SCHEMA).select(
        "upload_id", "tienda", "line_no", "received_at", "linea"
    )
