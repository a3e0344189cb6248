"""Store requests, sampling, segmentation and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.operators import sampling, segmentation as seg, stores
from basketry.plans import batch, ingest, models
from basketry.streaming import jobs as streams
from basketry.streaming.state import VersionedState, landing_source

REQ_SCHEMA = "request_id bigint, requested_at timestamp, action string, id_tienda bigint, nombre string"


@pytest.fixture(scope="module")
def registry_setup(spark):
    # Made-up registry, store files and create/delete requests.
    registry = spark.createDataFrame([(111, "Norte"), (118, "Centro"), (140, None)], "id_tienda int, nombre string")
    files = spark.createDataFrame([("111_Tran.csv",), ("140_Tran.csv",), ("131_Tran.csv",), ("102_Tran.csv",)],
                                  "source_file string")

    def t(day):
        return dt.datetime(2024, 7, day)

    requests = spark.createDataFrame(
        [
            (1, t(1), "create", 150, "  Plaza  "),
            (2, t(2), "create", 103, "Base"),
            (3, t(3), "create", 0, ""),
            (4, t(4), "create", 111, "Otra"),
            (5, t(5), "create", 131, "Bodega"),
            (6, t(6), "create", 118, "Renovada"),
            (7, t(7), "create", 155, "x" * 81),
            (8, t(8), "delete", 110, None),
            (9, t(9), "delete", 999, None),
            (10, t(10), "delete", 140, None),
            (11, t(12), "create", 140, "Vuelve"),
            (12, t(11), "create", 150, "Plaza"),
            (13, t(13), "rename", 111, "N"),
        ],
        REQ_SCHEMA,
    )
    return registry, files, requests


def test_register_stores_judged_alone(registry_setup):
    registry, files, requests = registry_setup
    got = {r.request_id: (r.ok, r.errores, r.nombre_final) for r in stores.register_stores(requests, registry, files).collect()}
    assert got[1] == (True, [], "Plaza")
    assert got[2] == (False, ["base_store"], None)
    assert got[3] == (False, ["id_not_positive", "empty_name"], None)
    assert got[4] == (False, ["already_registered"], None)
    assert got[5] == (False, ["file_exists"], None)
    assert got[6] == (True, [], "Renovada")  # registered without file: re-created
    assert got[7] == (False, ["name_too_long"], None)


def test_remove_stores(registry_setup):
    registry, _, requests = registry_setup
    got = {r.request_id: (r.ok, r.error) for r in stores.remove_stores(requests, registry).collect()}
    assert got == {8: (False, "base_protected"), 9: (False, "not_registered"), 10: (True, None)}


def test_apply_store_requests_in_time_order(registry_setup):
    registry, files, requests = registry_setup
    got = {r.request_id: (r.ok, r.errores) for r in stores.apply_store_requests(requests, registry, files).collect()}
    assert got[1] == (True, [])
    assert got[12] == (False, ["already_registered"])  # 150 now exists (request 1 came first)
    assert got[10] == (True, [])
    assert got[11] == (True, [])  # 140 was deleted, so creating it again works
    assert got[13] == (False, ["unsupported_action"])


def test_list_and_prune(spark, registry_setup):
    registry, files, _ = registry_setup
    listed = [(r.orden, r.id_tienda, r.nombre, r.es_base) for r in stores.list_stores(spark, registry, files).collect()]
    assert listed == [
        (1, 102, "Tienda 102", True), (2, 103, "Tienda 103", True), (3, 107, "Tienda 107", True),
        (4, 110, "Tienda 110", True), (5, 111, "Norte", False), (6, 140, "Tienda 140", False),
    ]
    assert sorted(r.id_tienda for r in stores.prune_registry(registry, files).collect()) == [111, 140]


def test_exact_sample_size_and_reproducible(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sampling.exact_sample(df, 800, ["k"], seed=7).collect())
    b = sorted(r.k for r in sampling.exact_sample(df, 800, ["k"], seed=7).collect())
    c = sorted(r.k for r in sampling.exact_sample(df, 800, ["k"], seed=8).collect())
    assert len(a) == 800 and len(set(a)) == 800 and a == b and a != c
    # roughly uniform: each fifth of the ids gets about a fifth of the sample
    counts = [sum(1 for x in a if lo <= x < lo + 1000) for lo in range(0, 5000, 1000)]
    assert all(110 <= n <= 210 for n in counts)
    assert sampling.exact_sample(df, 10_000, ["k"]).count() == 5000


def test_segmentation_is_a_kmeans_fixed_point(spark, small_dir):
    assign = models.segment_customers(spark, small_dir)
    z = models.standardize_features(spark, small_dir)
    rows = assign.join(z, seg.KEYS).collect()
    k = sorted({r.cluster_id for r in rows})
    assert k == [0, 1, 2, 3]
    cents = {c: [sum(getattr(r, f) for r in rows if r.cluster_id == c) / sum(1 for r in rows if r.cluster_id == c)
                 for f in seg.Z_FEATURES] for c in k}
    for r in rows:
        d = {c: sum((getattr(r, f) - cents[c][i]) ** 2 for i, f in enumerate(seg.Z_FEATURES)) for c in k}
        assert d[r.cluster_id] <= min(d.values()) * (1 + 1e-6) + 1e-9
    raw = {(r.id_tienda, r.id_cliente): r.n_transacciones for r in batch.por_cliente(spark, small_dir).collect()}
    means = [sum(raw[(r.id_tienda, r.id_cliente)] for r in rows if r.cluster_id == c) for c in k]
    sizes = [sum(1 for r in rows if r.cluster_id == c) for c in k]
    avg = [m / s for m, s in zip(means, sizes)]
    assert avg == sorted(avg)


def test_pca_axes_are_unit_and_signed(spark, small_dir):
    z = models.standardize_features(spark, small_dir)
    axes = seg.pca_axes(z)
    for j in range(2):
        col = axes[:, j]
        assert abs(sum(x * x for x in col) - 1) < 1e-9
        assert col[abs(col).argmax()] > 0


def _landing(tmp_path, src, table, key_cols, order_col):
    """Split an input table into several files landing in a folder, in the
    order the rows arrive (schema kept as stored)."""
    import pyarrow.compute as pc

    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.sort_by([(order_col, "ascending")] + [(k, "ascending") for k in key_cols])
    folder = tmp_path / table
    folder.mkdir()
    groups = list(dict.fromkeys(t.column(key_cols[0]).to_pylist()))
    chunk = max(1, len(groups) // 3)
    for i in range(0, len(groups), chunk):
        part = t.filter(pc.is_in(t.column(key_cols[0]), value_set=pa.array(groups[i:i + chunk])))
        pq.write_table(part, folder / f"part-{i:05d}.parquet")
    return str(folder)


def test_ingest_stream_resumes_without_loss_or_repeat(spark, small_dir, tmp_path):
    schema = spark.read.parquet(os.path.join(small_dir, "upload_lines.parquet")).schema
    landing = _landing(tmp_path, small_dir, "upload_lines", ["upload_id", "line_no"], "received_at")
    registered = streams._registered(spark, small_dir)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    # files arrive one per batch; a second run over the same checkpoint
    # finds nothing new and must not repeat any batch
    q = streams.run_ingest_stream(spark, landing_source(spark, landing, schema), registered, out, cp)
    q2 = streams.run_ingest_stream(spark, landing_source(spark, landing, schema), registered, out, cp)
    assert q.lastProgress is not None and q2 is not None
    got = spark.read.parquet(f"{out}/accepted").drop("batch_id")
    expected = ingest.accepted_lines(spark, small_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_checks_of_a_micro_batch_read_written_steps(spark, small_dir, tmp_path):
    """No check repeats the checks before it."""
    uploads = spark.read.parquet(os.path.join(small_dir, "upload_lines.parquet"))
    registered = spark.createDataFrame([(102,), (103,)], "id_tienda int")
    steps = streams._validated(spark, uploads, registered, str(tmp_path), 7)
    for name, step in zip(("inferred", "checked", "report"), steps, strict=True):
        files = step.inputFiles()
        assert files and all(f"{tmp_path}/checks/{name}/batch_id=7/" in f for f in files)


def test_incremental_por_dia_equals_batch(spark, small_dir, tmp_path):
    schema = spark.read.parquet(os.path.join(small_dir, "ticket_text.parquet")).schema
    landing = _landing(tmp_path, small_dir, "ticket_text", ["source_file", "line_no"], "source_file")
    state_root, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    streams.run_incremental_por_dia(spark, small_dir, landing_source(spark, landing, schema), state_root, cp)
    got = VersionedState(spark, state_root).latest().select("fecha", "id_tienda", "unidades", "n_transacciones")
    expected = batch.por_dia(spark, small_dir).select("fecha", "id_tienda", "unidades", "n_transacciones")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_incremental_por_cliente_equals_rebuild(spark, small_dir):
    got = streams.incremental_por_cliente(spark, small_dir)
    accepted = ingest.accepted_lines(spark, small_dir).select(
        F.col("upload_id").cast("string").alias("source_file"), F.col("line_no").cast("bigint"), F.col("linea").alias("value")
    )
    from basketry.operators import aggregates, tickets
    from basketry.plans.pipeline import pipeline

    text = spark.read.parquet(os.path.join(small_dir, "ticket_text.parquet")).select("source_file", "line_no", "value")
    p = pipeline(spark, small_dir, raw=text.unionByName(accepted))
    expected = aggregates.por_cliente(tickets.tickets_with_baskets(p.units))
    cols = ["id_tienda", "id_cliente", "n_transacciones", "unidades", "n_categorias", "fecha_min", "fecha_max", "dias_activos"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert got.count() == expected.count()


def test_dedup_drops_redelivered_content(spark, small_dir):
    kept = streams.dedup_ingest(spark, small_dir)
    accepted = ingest.accepted_lines(spark, small_dir)
    prints = streams.upload_fingerprints(accepted).collect()
    distinct_content = {(r.tienda, r.n_lines, r.h1, r.h2) for r in prints}
    assert kept.select("upload_id").distinct().count() == len(distinct_content)
    assert kept.exceptAll(accepted.select(*kept.columns)).count() == 0


def test_reprocess_adds_one_ticket_per_appended_line_with_units(spark, small_dir):
    from basketry.operators import parse, tickets
    from basketry.plans.pipeline import pipeline

    before = batch.meta_summary(spark, small_dir).first()
    after = ingest.reprocess_with_uploads(spark, small_dir).first()
    appended = ingest.append_store_lines(spark, small_dir).select("source_file", "line_no", "value")
    p = pipeline(spark, small_dir, raw=appended)
    with_units = tickets.tickets_with_baskets(p.units).count()
    assert after.total_transacciones - before.total_transacciones == with_units
    assert parse.parse_ticket_lines(appended).count() >= with_units


def test_regenerate_twice_gives_the_same_tables(spark, small_dir):
    first = models.regenerate_all(spark, small_dir).first()
    lines_first = batch.ticket_units(spark, small_dir).count()
    second = models.regenerate_all(spark, small_dir).first()
    assert first == second
    assert batch.ticket_units(spark, small_dir).count() == lines_first
    assert batch.build_aggregates(spark, small_dir).where("tabla = 'lines'").first().filas == lines_first


def test_incremental_por_dia_counts_a_row_delivered_in_two_batches_once(spark, small_dir, tmp_path):
    # Made-up store-file lines; line 3 arrives again in the second file.
    landing = tmp_path / "lines"
    landing.mkdir()
    rows1 = [("102_Tran.csv", 1, "2023-01-02|102|7|5 5"), ("102_Tran.csv", 2, "2023-01-02|102|8|6"),
             ("102_Tran.csv", 3, "2023-01-03|102|7|9")]
    rows2 = [("102_Tran.csv", 3, "2023-01-03|102|7|9"), ("102_Tran.csv", 4, "2022-11-20|102|9|1 2")]
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])
    for i, rows in enumerate([rows1, rows2]):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c) for c in cols], schema=schema), landing / f"part-{i}.parquet")
    spark_schema = spark.createDataFrame([], "source_file string, line_no bigint, value string").schema
    src = landing_source(spark, str(landing), spark_schema)
    state_root, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    streams.run_incremental_por_dia(spark, small_dir, src, state_root, cp)
    got = {(r.fecha.isoformat(), r.id_tienda): (r.unidades, r.n_transacciones)
           for r in VersionedState(spark, state_root).latest().collect()}
    assert got == {("2023-01-02", 102): (3, 2), ("2023-01-03", 102): (1, 1), ("2022-11-20", 102): (2, 1)}


def test_dedup_remembers_uploads_across_batches(spark, small_dir, tmp_path):
    schema = spark.read.parquet(os.path.join(small_dir, "upload_lines.parquet")).schema
    landing = _landing(tmp_path, small_dir, "upload_lines", ["upload_id", "line_no"], "received_at")
    out, cp = str(tmp_path / "dedup"), str(tmp_path / "cp")
    streams.run_dedup_ingest(spark, landing_source(spark, landing, schema), streams._registered(spark, small_dir), out, cp)
    batches = {r.upload_id for r in spark.read.parquet(f"{out}/first_deliveries").select("upload_id").collect()}
    single = {r.upload_id for r in streams.dedup_ingest(spark, small_dir).select("upload_id").collect()}
    assert batches == single


def test_dedup_drops_identical_uploads_in_later_batches(spark, small_dir, tmp_path):
    # Made-up uploads (store, batch, lines): 6 repeats 1 a little later in the
    # same batch and 2 and 5 repeat it in later batches (all dropped); 3 has
    # the same lines in another order and 4 is another store (both kept).
    a = ["2023-01-02|102|7|5 5", "2023-01-03|102|8|6"]
    uploads = {
        1: (102, 1, a), 6: (102, 1, list(a)),
        2: (102, 2, a), 3: (102, 2, list(reversed(a))),
        4: (103, 3, ["2023-01-02|103|7|700"]), 5: (102, 3, a),
    }
    landing = tmp_path / "uploads"
    landing.mkdir()
    schema = pa.schema([("upload_id", pa.int64()), ("file_name", pa.string()), ("target_store", pa.int32()),
                        ("received_at", pa.timestamp("us")), ("line_no", pa.int32()), ("value", pa.string())])
    for batch_no in (1, 2, 3):
        rows = [(uid, f"{uid}.csv", store, dt.datetime(2024, 1, batch_no, 0, 0, uid), i, line)
                for uid, (store, b, lines) in uploads.items() if b == batch_no
                for i, line in enumerate(lines, start=1)]
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       landing / f"part-{batch_no}.parquet")
    registered = spark.createDataFrame([(s,) for s in (102, 103, 107, 110)], "id_tienda int")
    spark_schema = spark.read.parquet(str(landing)).schema
    out, cp = str(tmp_path / "dedup"), str(tmp_path / "cp")
    streams.run_dedup_ingest(spark, landing_source(spark, str(landing), spark_schema), registered, out, cp)
    kept = {r.upload_id for r in spark.read.parquet(f"{out}/first_deliveries").select("upload_id").distinct().collect()}
    assert kept == {1, 3, 4}


def test_tickets_of_removed_stores_are_gone(spark, small_dir, tmp_path):
    from basketry.plans import stores as jobs
    from basketry.sources import tables

    data = str(tmp_path)
    for name in ("product_catalog", "category_names", "upload_lines"):
        tables.read_table(spark, small_dir, name).write.parquet(tables.table_path(data, name))
    lines = tables.ticket_text(spark, small_dir).where("source_file = '103_Tran.csv' AND contains(value, '|103|')")
    own = lines.withColumn("source_file", F.lit("900_Tran.csv"))
    own = own.withColumn("value", F.regexp_replace("value", r"\|103\|", "|900|"))
    lines.union(own).write.parquet(tables.table_path(data, "ticket_text"))
    registry = spark.createDataFrame([(900, "Nueva")], "id_tienda int, nombre string")
    registry.write.parquet(tables.table_path(data, "store_registry"))
    requests = spark.sql(
        "SELECT 1L request_id, timestamp'2024-01-01' requested_at, 'delete' action, 900L id_tienda, '' nombre"
    )
    requests.write.parquet(tables.table_path(data, "store_requests"))

    def sold(folder):
        return {r.id_tienda for r in batch.por_dia(spark, folder).select("id_tienda").distinct().collect()}

    assert sold(data) == {103, 900}
    for job, left in ((jobs.remove_stores, jobs.data_after_delete), (jobs.apply_store_requests, jobs.data_after_requests)):
        assert [r.ok for r in job(spark, data).collect()] == [True]
        assert sold(left(spark, data)) == {103}
        assert tables.ticket_text(spark, left(spark, data)).count() == lines.count()
        assert tables.store_registry(spark, left(spark, data)).count() == 0
