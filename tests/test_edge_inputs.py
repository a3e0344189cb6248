"""Single odd rows must not stop a job or change the others' results."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from basketry.operators import dashboard, rules, segmentation as seg, validation
from basketry.plans import models
from basketry.sources import fs

UPLOADS = (
    "upload_id long, file_name string, target_store int, received_at timestamp, line_no int, value string"
)


def test_store_number_beyond_int_names_no_store(spark):
    # uploads made up for the test
    rows = [
        (1, "a.csv", None, None, 1, "2024-01-02|99999999999|5|3"),
        (2, "b.csv", None, None, 1, "2024-01-02|103|5|3"),
        (3, "c.csv", None, None, 1, "2024-01-02|103|5|3"),
        (3, "c.csv", None, None, 2, "2024-01-02|99999999999|5|3"),
    ]
    registered = spark.createDataFrame([(103,)], "id_tienda int")
    found = validation.infer_store(spark.createDataFrame(rows, UPLOADS), registered).collect()
    assert {r.upload_id: (r.estado, r.tienda) for r in found} == {
        1: ("no_store", None),
        2: ("ok", 103),
        3: ("ok", 103),
    }


def _clients(spark, units):
    rows = [(102, i, 2 * i, u, i % 3 + 1, 0.5 * i) for i, u in enumerate(units, 1)]
    names = "id_tienda int, id_cliente long, n_transacciones long, unidades long, n_categorias long, frecuencia_semanal double"
    dates = {"fecha_min": F.to_date(F.lit("2023-05-01")), "fecha_max": F.to_date(F.lit("2023-06-01"))}
    return spark.createDataFrame(rows, names).withColumns(dates)


def test_correlation_has_no_rows_for_a_constant_feature(spark):
    assert dashboard.heatmap_correlacion(_clients(spark, [7, 7, 7, 7])).count() == 0
    assert dashboard.heatmap_correlacion(_clients(spark, [7, 9, 12, 4])).count() == 16


def test_scores_halfway_between_thousandths_round_up(spark):
    history = spark.createDataFrame([(1, [1, 2, 3])], "id_cliente long, categorias array<int>")
    weights = [(1, 9, 0.3155, 1.0), (2, 9, 0.3155, 1.0), (3, 9, 0.3155, 1.0)]  # 0.9465 in all
    found = rules.recommend_for_clients(
        history,
        spark.createDataFrame(weights, "antecedent int, consequent int, lift double, confidence double"),
        spark.createDataFrame([(9, "nine")], "id_categoria int, nombre_categoria string"),
    )
    assert [r.score for r in found.collect()] == [0.947]


def test_new_client_is_placed_from_the_saved_scaling(spark, small_dir):
    wh = models.ensure_segmentation(spark, small_dir)
    info = json.loads(fs.read_text(spark, wh.path("models/segmentation.json")))
    scaling = {c: (s["mean"], s["deviation"]) for c, s in info["scaling"].items()}
    saved = wh.read_any("segmentacion_clientes")
    again = seg.scale_features(saved.select(*seg.KEYS, *seg.FEATURES, "cluster_id"), scaling, keep=["cluster_id"])
    placed = seg.assign_clusters(again, info["centroids_z"]).withColumnRenamed("cluster_id", "nearest")
    pairs = placed.join(saved, seg.KEYS).select("nearest", "cluster_id").distinct().collect()
    assert len(pairs) == len({p.nearest for p in pairs}) == len({p.cluster_id for p in pairs}) == 4
