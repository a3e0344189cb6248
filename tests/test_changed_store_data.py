"""Jobs on store data that changed: appended uploads, removed stores, raw files."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import insights, messages, rules, segmentation as seg
from basketry.plans import batch, dashboard, figures, folders, history, ingest, models, stores
from basketry.sources import tables
from basketry.sources.store_data import ViewLog, open_view
from basketry.streaming import jobs as streams

# All tickets, uploads and requests below are made up for the tests.
LINES = [
    ("102_Tran.csv", 1, "2023-05-01|102|7|5 5 6"), ("102_Tran.csv", 1, "2023-05-01|102|7|5 5 6"),
    ("102_Tran.csv", 4, "2023-05-02|102|8|9"), ("111_Tran.csv", 2, "2023-05-02|111|7|700"),
    ("111_Tran.csv", 3, " \r"), ("107_Tran.csv", 1, "2023-05-02|107|7"),
]
UPLOADS = [
    (1, "102.csv", 102, dt.datetime(2024, 1, 1), i + 1, f"2023-06-0{i + 1}|102|9{i}|1 2") for i in range(3)
] + [(2, "102b.csv", 102, dt.datetime(2024, 1, 2), 1, "2023-06-01|102|x|1")]


def _write(spark, folder, requests=()):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tables.table_path(folder, name))

    save("ticket_text", LINES, "source_file string, line_no bigint, value string")
    save("product_catalog", [(1, "sku", "categoria"), (2, "700", "3")], "row_no bigint, sku string, categoria string")
    save("category_names", [(1, "Uno")], "id_categoria int, nombre_categoria string")
    save("store_registry", [(111, "Norte")], "id_tienda int, nombre string")
    save("store_requests", list(requests), "request_id bigint, requested_at timestamp, action string, id_tienda bigint, nombre string")
    save("upload_lines", UPLOADS, "upload_id bigint, file_name string, target_store int, received_at timestamp, line_no int, value string")
    return folder


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    day = dt.datetime(2024, 2, 1)
    requests = [(1, day, "delete", 111, None), (2, day, "create", 111, "Otra"), (3, day, "delete", 102, None),
                (4, day, "create", 150, "Plaza")]
    return _write(spark, str(tmp_path_factory.mktemp("data")), requests)


def _tickets(spark, folder):
    return {r.id_tienda: r.n for r in batch.por_tx(spark, folder).groupBy("id_tienda").agg(F.count("*").alias("n")).collect()}


def test_each_accepted_line_is_a_ticket_more_on_the_dashboard(spark, data):
    wide = dashboard.DashboardFilter((102, 111), dt.date(2023, 1, 1), dt.date(2023, 12, 31))

    def shown(df):
        return {(r.seccion, r.clave, r.campo): r.valor for r in df.collect()}

    before = shown(figures.dashboard_figures(spark, data, wide))
    after = shown(ingest.dashboard_after_uploads(spark, data, wide))
    assert before["kpis", "", "n_transacciones"] == 3 and after["kpis", "", "n_transacciones"] == 6
    assert after["serie_dia", "2023-06-02", "unidades"] == 2 and ("serie_dia", "2023-06-02", "unidades") not in before
    assert after["top_clientes", "7", "n_transacciones"] == 2
    assert _tickets(spark, data) == {102: 2, 111: 1}
    appended = tables.ticket_text(spark, ingest.data_with_uploads(spark, data)).where("value like '%|9_|%'").collect()
    assert sorted((r.source_file, r.line_no) for r in appended) == [("102_Tran.csv", n) for n in (5, 6, 7)]


def test_requests_leave_a_view_without_deleted_stores(spark, data):
    left = stores.store_data_after_admin(spark, data).collect()
    assert sorted(map(tuple, left)) == sorted({line for line in LINES if line[0] != "111_Tran.csv"})
    folder = stores.data_after_requests(spark, data)
    assert open_view(spark, folder).files == {"102_Tran.csv": 4, "107_Tran.csv": 1, "111_Tran.csv": 0, "150_Tran.csv": 0}
    assert [r.id_tienda for r in stores.list_stores(spark, folder).collect()] == [102, 103, 107, 110, 111, 150]
    assert _tickets(spark, folder) == {102: 2}
    # uploads for the store created again are appended to its empty file
    assert _tickets(spark, ingest.data_with_uploads(spark, folder)) == {102: 5}


def test_lines_appended_after_a_removal_count(spark, tmp_path, data):
    schema = "source_file string, line_no bigint, value string"
    for name in ("a", "b"):
        spark.createDataFrame([("111_Tran.csv", 4, name)], schema).write.parquet(str(tmp_path / name))
    view = open_view(spark, data).with_lines(spark, str(tmp_path / "a")).without({"111_Tran.csv"})
    view = view.with_empty({"111_Tran.csv"}).with_lines(spark, str(tmp_path / "b"))
    assert [r.value for r in view.lines(spark).where("source_file = '111_Tran.csv'").collect()] == ["b"]


def test_streams_append_to_the_store_data(spark, data):
    for job, name in ((streams.ingest_stream, "ingest"), (streams.dedup_ingest, "dedup")):
        assert job(spark, data).count() == 3
        log = ViewLog(spark, f"{streams.stream_folder(spark, data, name)}/store_data", open_view(spark, data))
        assert _tickets(spark, log.latest()) == {102: 5, 111: 1}


def test_a_batch_that_runs_again_appends_once(spark, tmp_path, data):
    log = ViewLog(spark, str(tmp_path / "log"), open_view(spark, data))
    accepted = ingest.accepted_lines(spark, data)
    for batch_id in (0, 1, 1):
        streams.append_batch(spark, log, batch_id, accepted)
    lines = tables.ticket_text(spark, log.latest()).where("source_file = '102_Tran.csv'").distinct()
    assert sorted(r.line_no for r in lines.collect()) == [1, 4, 5, 6, 7, 8, 9, 10]


def test_build_from_a_folder_of_ticket_files(spark, tmp_path, data):
    texts = {
        "102_Tran.csv": b"2023-05-01|102|7|5 5 6\r\n\r\n2023-05-02|102|8|9\r\n", "111_Tran.csv": b"bad\n2023-05-02|111|7|700",
        "107_Tran.csv": b"", "notes.txt": b"2023-05-01|102|7|5",
    }
    for name, content in texts.items():
        (tmp_path / name).write_bytes(content)
    rows = folders.build_from_folder(spark, str(tmp_path), data).collect()
    assert sorted(map(tuple, rows)) == [
        ("102_Tran.csv", 3, 2, 4, 0), ("107_Tran.csv", 0, 0, 0, 0), ("111_Tran.csv", 2, 1, 1, 1),
    ]
    assert _tickets(spark, folders.open_folder(spark, str(tmp_path), data)) == {102: 2, 111: 1}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        folders.build_from_folder(spark, str(tmp_path / "none"), data)


def test_status_builds_nothing(spark, tmp_path):
    folder = _write(spark, str(tmp_path / "fresh"))
    assert tuple(models.models_ready(spark, folder).first()) == (False, False, False)
    assert tuple(models.models_ready(spark, folder).first()) == (False, False, False)
    assert tuple(models.prepare_models(spark, folder).first()) == (True, False, False)


def test_messages_name_the_fault(spark):
    lines = {
        1: ("2023-13-01 |١٠٣|5|1|z", ["many_fields", "bad_date", "wrong_store"]),
        2: ("2023-01-01|102|5|7 0077 x9", ["item_not_numeric", "category_out_of_range"]),
    }
    checked = spark.createDataFrame([(1, n, codes, value) for n, (value, codes) in lines.items()],
                                    "upload_id bigint, n int, errores array<string>, value string")
    errors = [(1, n, code) for n, (_, codes) in lines.items() for code in codes] + [(1, None, "low_valid_ratio"), (2, None, "several_stores")]
    errors = spark.createDataFrame([(u, i, c, n) for i, (u, n, c) in enumerate(errors)], "upload_id bigint, pos int, codigo string, linea int")
    inferred = spark.createDataFrame([(1, 102, []), (2, None, [103, 110])], "upload_id bigint, tienda int, tiendas array<int>")
    report = spark.createDataFrame([(1, 0, 2), (2, 0, 9)], "upload_id bigint, lineas_validas bigint, lineas_totales bigint")
    found = {r.codigo: r.mensaje for r in messages.validation_messages(errors, inferred, report, checked).collect()}
    assert found == {
        "many_fields": "Línea 1: demasiados campos | (5)",
        "bad_date": "Línea 1: fecha inválida '2023-13-01' (use AAAA-MM-DD)",
        "wrong_store": "Línea 1: tienda 103 debe ser 102",
        "item_not_numeric": "Línea 2: ítem no numérico 'x9'",
        "category_out_of_range": "Línea 2: categoría 77 fuera de rango 1-50",
        "low_valid_ratio": "Solo 0/2 líneas válidas (mínimo 95%)",
        "several_stores": "Varias tiendas en un archivo (103, 110). Sube datos por tienda.",
    }


def test_every_listed_error_has_a_message(spark, medium_dir):
    rows = ingest.validation_messages(spark, medium_dir).collect()
    assert len(rows) == ingest.validation_error_list(spark, medium_dir).count() and all(r.mensaje for r in rows)


def test_rules_from_all_frequent_sets(spark):
    random = np.random.default_rng(1)
    baskets = [sorted(set(random.choice(7, random.integers(2, 6), p=[0.3, 0.2, 0.2, 0.1, 0.1, 0.09, 0.01]) + 1)) for _ in range(300)]
    baskets = [[int(c) for c in b] for b in baskets if len(b) > 1]
    count = {s: sum(set(s) <= set(b) for b in baskets) for k in range(1, 8) for s in itertools.combinations(range(1, 8), k)}
    n, expected = len(baskets), {}
    for s, n_set in count.items():
        for c in s if len(s) > 1 else ():
            left = tuple(x for x in s if x != c)
            if n_set * 50 >= n and n_set * 100 >= 8 * count[left]:
                expected[left, c] = (n_set, n_set / n, n_set / count[left], n_set / count[left] * n / count[c,])
    rows = insights.mine_category_rules(spark.createDataFrame([(b,) for b in baskets], "categorias array<int>")).collect()
    assert {(tuple(r.antecedentes), r.consecuente) for r in rows} == set(expected)
    for r in rows:
        assert tuple(r)[2:] == pytest.approx(expected[tuple(r.antecedentes), r.consecuente], abs=6e-5)
    assert insights.mine_category_rules(spark.createDataFrame([([1, 2],)], "categorias array<int>")).count() == 0


def test_segments_and_their_categories(spark):
    units = spark.createDataFrame([(102, c, k) for c, k in [(1, 5), (1, 5), (1, 6), (2, 6), (3, 6)]], "id_tienda int, id_cliente bigint, id_categoria int")
    segments = spark.createDataFrame([(102, 1, 0), (102, 2, 1), (102, 3, 1)], "id_tienda int, id_cliente bigint, cluster_id int")
    names = spark.createDataFrame([(5, "a"), (6, "b")], "id_categoria int, nombre_categoria string")
    rows = {tuple(r)[:5]: (r.participacion, r.indice) for r in insights.segment_categories(units, segments, names).collect()}
    assert rows == {
        (0, 5, "a", 2, 1): pytest.approx((2 / 3, 2 / 3 / (2 / 5))),
        (0, 6, "b", 1, 1): pytest.approx((1 / 3, 1 / 3 / (3 / 5))),
        (1, 6, "b", 2, 2): pytest.approx((1, 1 / (3 / 5))),
    }


def test_labels_profiles_and_centroids_by_hand(spark):
    clients = [(102, 1, 10, 90, 5, 1.0), (102, 2, 20, 110, 7, 1.0), (102, 3, 2, 4, 2, 9.0), (102, 4, 1, 3, 9, 0.5), (102, 5, 1, 2, 1, 0.1)]
    table = spark.createDataFrame(clients, ["id_tienda", "id_cliente", *seg.FEATURES])
    segments = spark.createDataFrame([(102, c, k) for c, k in [(1, 0), (2, 0), (3, 1), (4, 2), (5, 3)]], [*seg.KEYS, "cluster_id"])
    centroids = {r.cluster_id: tuple(r)[1:] for r in seg.denormalize_centroids(segments, table).collect()}
    assert centroids[0] == (15, 100, 6, 1.0) and centroids[3] == (1, 2, 1, 0.1)
    profiles = {r.cluster_id: (r.n_clientes, r.porcentaje, r.etiqueta) for r in seg.cluster_profiles(segments, table).collect()}
    assert profiles == {
        0: (2, 40.0, seg.LABEL_INTENSIVE), 1: (1, 20.0, seg.LABEL_INTENSIVE), 2: (1, 20.0, seg.LABEL_DIVERSE), 3: (1, 20.0, seg.LABEL_OCCASIONAL),
    }


def test_new_clients_join_the_nearest_segment(spark):
    new = spark.createDataFrame([(102, 1, 3, 5, 7, 2.0), (102, 2, 9, 5, 7, 2.0)], ["id_tienda", "id_cliente", *seg.FEATURES])
    scaling = dict(zip(seg.FEATURES, [(3.0, 2.0), (5.0, 0.0), (6.0, 0.0), (0.0, 1.0)]))
    rows = seg.place_clients(new, scaling, [[0, 0, 1, 2], [3, 0, 1, 2], [3, 0, 1, 2]]).orderBy("id_cliente").collect()
    assert [tuple(r)[2:] for r in rows] == [(0.0, 0.0, 1.0, 2.0, 0), (3.0, 0.0, 1.0, 2.0, 1)]


def test_cluster_counts_against_pairwise_distances(spark):
    random = np.random.default_rng(2)
    points = np.concatenate([random.normal(c, 0.2, (15, 4)) for c in (0, 3, 6)])
    z = spark.createDataFrame([(1, i, *map(float, p)) for i, p in enumerate(points)], [*seg.KEYS, *seg.Z_FEATURES])
    found = {k: (spread, silhouette) for k, spread, silhouette in seg.compare_cluster_counts(z, [3, 5], restarts=3)}
    assert set(found) == {3}  # five clusters need fifty clients
    group, far = np.repeat(range(3), 15), ((points[:, None] - points[None]) ** 2).sum(axis=2)
    a = np.array([far[i, group == g].sum() / 14 for i, g in enumerate(group)])
    b = np.array([min(far[i, group == h].mean() for h in range(3) if h != g) for i, g in enumerate(group)])
    spread = sum(((points[group == g] - points[group == g].mean(axis=0)) ** 2).sum() for g in range(3))
    assert found[3] == pytest.approx((spread, ((b - a) / np.maximum(a, b)).mean()))


def test_later_tickets_do_not_change_past_recommendations(spark):
    recommended = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (2, 1, 5), (3, 1, 5)], "id_cliente bigint, rango int, id_categoria int")
    later = spark.createDataFrame([(1, [5, 7]), (1, [9]), (2, [6])], "id_cliente bigint, categorias array<int>")
    rows = sorted(map(tuple, insights.backtest_recommendations(recommended, later).collect()))
    assert rows == [(1, 2, 1, 0.5), (2, 1, 0, 0.0)]


def test_past_and_later_baskets_are_told_apart_in_one_grouping(spark):
    cut = dt.date(2024, 3, 1)
    rows = [(1, cut - dt.timedelta(days=1), [5]), (1, cut, [6, 7]), (1, cut, [9]), (2, cut, [5]), (3, dt.date(2024, 1, 1), [5])]
    found = insights.past_and_later(spark.createDataFrame(rows, "id_cliente bigint, fecha date, categorias array<int>"), cut)
    assert list(map(tuple, found.collect())) == [(1, 1 << 5, 1 << 6 | 1 << 7 | 1 << 9)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_ignores_what_comes_later(spark):
    lo = dt.date(2024, 6, 3)
    past = [(102, lo - dt.timedelta(days=d), 10 if d % 7 else 24) for d in range(1, 60)]
    schema = "id_tienda int, fecha date, n_transacciones bigint"
    with_later = spark.createDataFrame([*past, (102, lo, 99), (103, lo, 5)], schema)
    rows = {r.fecha: r for r in insights.forecast_store_tickets(with_later, lo).collect()}
    assert len(rows) == 28 and {r.id_tienda for r in rows.values()} == {102}
    assert tuple(rows[lo])[2:] == (pytest.approx(24), 24, 99)
    assert tuple(rows[lo + dt.timedelta(days=8)])[2:] == (pytest.approx(10), 10, 0)


def test_rules_grouped_per_antecedent(spark):
    rows = spark.createDataFrame([(1, 3, 0.2, 0.5, 1.5, 2), (1, 2, 0.1, 0.4, 2.0, 1), (4, 1, 0.1, 0.1, 1.0, 1)], rules.RULE_COLUMNS)
    grouped = {r.antecedent: (r.n_reglas, [x.consequent for x in r.reglas]) for r in rules.rules_by_antecedent(rows).collect()}
    assert grouped == {1: (2, [2, 3]), 4: (1, [1])}


def test_history_of_requests_and_uploads(spark, tmp_path):
    def day(n):
        return dt.datetime(2024, 1, n)

    requests = [(1, day(3), "delete", 111, None), (2, day(5), "create", 111, "Otra"), (3, day(4), "create", 150, "Plaza"),
                (4, day(8), "delete", 150, None), (5, day(9), "delete", 102, None)]
    folder = _write(spark, str(tmp_path / "data"), requests)
    arrivals = {  # upload: store, day
        11: (111, 2),  # deleted with its store
        12: (111, 3),  # arrives as the store is deleted: refused
        13: (111, 5), 14: (111, 6),  # the store is there again, empty
        15: (150, 3),  # not created yet
        16: (150, 6),  # deleted later
        17: (102, 1), 18: (133, 7),
    }
    lines = [(u, "f", s, day(d), n, f"2023-06-01|{s}|9|1 2") for u, (s, d) in arrivals.items() for n in (1, 2)]
    spark.createDataFrame(lines, "upload_id bigint, file_name string, target_store int, received_at timestamp, "
                          "line_no int, value string").write.mode("overwrite").parquet(tables.table_path(folder, "upload_lines"))
    found = {tuple(r) for r in history.replay_store_operations(spark, folder).collect()}
    assert found == {
        ("102_Tran.csv", True, 4, 2, 4, 8), ("107_Tran.csv", True, 1, 0, 0, 0), ("111_Tran.csv", True, 4, 4, 4, 8),
    }
    refused = spark.read.parquet(f"{history.history_folder(spark, folder)}/quarantine")
    assert {(r.upload_id, r.motivo) for r in refused.collect()} == {(u, "store_not_registered") for u in (12, 15, 18)}
