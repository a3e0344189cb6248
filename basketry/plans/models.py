"""Model jobs: association rules, recommendations and customer segmentation.

The segmentation (k-means with restarts plus PCA) is fitted once per
warehouse and saved there with its scaling, centroids and projection axes;
the jobs that profile, label or plot segments read the saved assignment.
"""

from __future__ import annotations

import datetime as dt
import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import aggregates, insights
from basketry.operators import rules as rules_ops
from basketry.operators import segmentation as seg
from basketry.operators.dashboard import DEFAULT_FILTER, DashboardFilter
from basketry.operators.sampling import exact_sample
from basketry.plans.build import Warehouse, build_aggregates, ensure_warehouse, warehouse_for
from basketry.plans.ingest import accepted_lines
from basketry.plans.pipeline import pipeline
from basketry.sources import fs
from basketry.sources.tables import recommendation_requests

SAMPLE_BASKETS = 80_000
SCATTER_POINTS = 800

_model_lock = threading.Lock()


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return ensure_warehouse(spark, data_dir)


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_ops.multi_category_baskets(_wh(spark, data_dir).read("canastas"))


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_ops.cooccurrence_pairs(_baskets(spark, data_dir))


def category_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_ops.category_basket_counts(_baskets(spark, data_dir))


def train_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over every multi-category basket, mined once per warehouse and
    stored; the recommenders and summaries read the stored rules."""
    wh = _wh(spark, data_dir)
    path = wh.path("models/rules_full")
    with _model_lock:
        if not fs.exists(spark, f"{path}/_SUCCESS"):
            rules_ops.train_rules(_baskets(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*rules_ops.RULE_COLUMNS)


def train_rules_remapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules after looking SKU-store categories up once more as SKUs."""
    sku_map = pipeline(spark, data_dir).sku_map
    # Only SKUs 1..50 can collide with a category id: at most 50 rows.
    small = {r["id_producto"]: r["id_categoria"] for r in sku_map.where(F.col("id_producto").between(1, 50)).collect()}
    remapped = rules_ops.remap_baskets(_wh(spark, data_dir).read("canastas"), small)
    return rules_ops.train_rules(rules_ops.multi_category_baskets(remapped))


def sample_from(wh: Warehouse, k: int = SAMPLE_BASKETS, seed: int = 42) -> DataFrame:
    canastas = wh.read("canastas").select("id_transaccion", "fecha", "id_tienda", "id_cliente", "categorias")
    return exact_sample(canastas, k, ["id_transaccion"], seed)


def sample_baskets(spark: SparkSession, data_dir: str, k: int = SAMPLE_BASKETS, seed: int = 42) -> DataFrame:
    """Exactly min(k, tickets) baskets drawn uniformly, reproducible by seed."""
    return sample_from(_wh(spark, data_dir), k, seed)


def train_rules_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules trained on the bounded basket sample."""
    return rules_ops.train_rules(rules_ops.multi_category_baskets(sample_baskets(spark, data_dir)))


def rules_by_antecedent(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_ops.rules_by_antecedent(train_rules(spark, data_dir))


def rules_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_ops.rules_meta(train_rules(spark, data_dir), _baskets(spark, data_dir))


def recommend_for_clients(spark: SparkSession, data_dir: str, f: DashboardFilter = DEFAULT_FILTER) -> DataFrame:
    """Up to eight new categories for every client with history in the filter."""
    history = _wh(spark, data_dir).read("canastas").where(f.days())
    categories = pipeline(spark, data_dir).categories
    return rules_ops.recommend_for_clients(history, train_rules(spark, data_dir), categories)


def recommend_for_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = pipeline(spark, data_dir).categories
    return rules_ops.recommend_for_categories(train_rules(spark, data_dir), categories)


# --- segmentation -----------------------------------------------------------


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.standardize_features(_wh(spark, data_dir).read("por_cliente"))


def _fit_segmentation(spark: SparkSession, wh: Warehouse) -> None:
    clients = seg.complete_clients(wh.read("por_cliente"))
    if clients.limit(seg.MIN_CLIENTS).count() < seg.MIN_CLIENTS:
        raise seg.TooFewClients(f"segmentation needs at least {seg.MIN_CLIENTS} clients")
    scaling = seg.feature_scaling(clients)
    z = seg.scale_features(clients, scaling, keep=seg.FEATURES)
    model = seg.fit_kmeans(z)
    assigned = model.transform(seg._vectors(z)).drop("features").withColumnRenamed("prediction", "raw_id")
    axes = seg.pca_axes(z)
    out = seg.renumber_clusters(assigned)
    out = seg.project(out, axes, keep=out.columns)
    out.write.mode("overwrite").parquet(wh.path("segmentacion_clientes"))
    out = wh.read_any("segmentacion_clientes")
    model.write().overwrite().save(wh.path("models/kmeans"))
    info = {
        "scaling": {c: {"mean": mean, "deviation": sd} for c, (mean, sd) in scaling.items()},
        "centroids_z": seg.centroids_of(out),
        "pca_axes": axes.tolist(),
        "training_cost": float(model.summary.trainingCost),
    }
    fs.write_text(spark, wh.path("models/segmentation.json"), json.dumps(info))
    fs.write_text(spark, wh.path("models/_SEGMENTATION_SUCCESS"), "ok")


def ensure_segmentation(spark: SparkSession, data_dir: str, force: bool = False) -> Warehouse:
    return ensure_segmentation_on(spark, _wh(spark, data_dir), force)


def ensure_segmentation_on(spark: SparkSession, wh: Warehouse, force: bool = False) -> Warehouse:
    with _model_lock:
        if force or not fs.exists(spark, wh.path("models/_SEGMENTATION_SUCCESS")):
            fs.remove_own(spark, wh.path("models/_SEGMENTATION_SUCCESS"))
            _fit_segmentation(spark, wh)
    return wh


def _assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_segmentation(spark, data_dir).read_any("segmentacion_clientes")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assignment(spark, data_dir).select(*seg.KEYS, "cluster_id")


def assign_clusters(spark: SparkSession, data_dir: str, centroids=seg.DEFAULT_CENTROIDS) -> DataFrame:
    return seg.assign_clusters(standardize_features(spark, data_dir), centroids)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.pca_projection(standardize_features(spark, data_dir))


def denormalize_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    por_cliente = _wh(spark, data_dir).read("por_cliente")
    return seg.denormalize_centroids(segment_customers(spark, data_dir), por_cliente)


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.label_clusters(denormalize_centroids(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    por_cliente = _wh(spark, data_dir).read("por_cliente")
    return seg.cluster_profiles(segment_customers(spark, data_dir), por_cliente)


def sample_scatter(spark: SparkSession, data_dir: str, k: int = SCATTER_POINTS, seed: int = 42) -> DataFrame:
    """Exactly min(k, clients) segmented clients with their projection."""
    assigned = _assignment(spark, data_dir).select(*seg.KEYS, "cluster_id", "pc1", "pc2")
    return exact_sample(assigned, k, seg.KEYS, seed)


# --- training entry points ----------------------------------------------------


def train_models_on(spark: SparkSession, wh: Warehouse, force: bool = False, sampled: bool = True) -> DataFrame:
    """Fit segmentation and rules over a warehouse and save them.

    Rules come from the bounded sample of baskets, or from all if not ``sampled``;
    each kind is saved in a folder of its own. The segmentation must succeed (too few clients raise). A rule model that
    cannot be trained (under 100 multi-category baskets) is recorded in the
    summary instead of failing the job.
    """
    ensure_segmentation_on(spark, wh, force)
    assignment = wh.read_any("segmentacion_clientes")
    por_cliente = wh.read("por_cliente")
    seg.cluster_profiles(assignment.select(*seg.KEYS, "cluster_id"), por_cliente).write.mode(
        "overwrite"
    ).parquet(wh.path("models/cluster_profiles"))
    exact_sample(assignment.select(*seg.KEYS, "cluster_id", "pc1", "pc2"), SCATTER_POINTS, seg.KEYS).write.mode(
        "overwrite"
    ).parquet(wh.path("models/scatter"))

    folder = wh.path("models" if sampled else "models/full")
    baskets = sample_from(wh) if sampled else wh.read("canastas")
    baskets = rules_ops.multi_category_baskets(baskets)
    if sampled:  # drawn once; all baskets are read where they are
        baskets.write.mode("overwrite").parquet(f"{folder}/rule_baskets")
        baskets = spark.read.parquet(f"{folder}/rule_baskets")
    rules_ops.train_rules(baskets).write.mode("overwrite").parquet(f"{folder}/rules")
    rules = spark.read.parquet(f"{folder}/rules")
    rules_ops.rules_by_antecedent(rules).write.mode("overwrite").parquet(f"{folder}/rules_by_antecedent")
    rules_ops.rules_meta(rules, baskets).write.mode("overwrite").parquet(f"{folder}/rules_meta")
    clients = seg.complete_clients(por_cliente).count()
    m = spark.read.parquet(f"{folder}/rules_meta").first()
    n_canastas = int(m["n_canastas"])
    summary = [(clients, seg.N_CLUSTERS, n_canastas, int(m["n_reglas"]), n_canastas >= rules_ops.MIN_BASKETS)]
    return spark.createDataFrame(
        summary, "n_clientes bigint, n_clusters int, n_canastas bigint, n_reglas bigint, recomendador_ok boolean"
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the segmentation and the sampled rules; summary row."""
    return train_models_on(spark, _wh(spark, data_dir))


def train_models_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the segmentation and the rules of all baskets; summary row."""
    return train_models_on(spark, _wh(spark, data_dir), sampled=False)


def models_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether tables, segmentation and rules are saved; builds and trains nothing."""
    wh = warehouse_for(spark, data_dir)
    tables = wh.ready() and wh.counts()["por_tx"] > 0
    segments = tables and fs.exists(spark, wh.path("models/_SEGMENTATION_SUCCESS"))
    rules = segments and fs.exists(spark, wh.path("models/rules_meta/_SUCCESS"))
    rules = rules and spark.read.parquet(wh.path("models/rules_meta")).first()["n_canastas"] >= rules_ops.MIN_BASKETS
    return spark.createDataFrame(
        [(tables, segments, rules)], "aggregates_ready boolean, ml_ready boolean, recommender_ready boolean"
    )


def prepare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, train the models as far as the data allow, and tell what is ready."""
    build_aggregates(spark, data_dir)
    try:
        train_models(spark, data_dir)
    except seg.TooFewClients:
        pass  # the status says so
    return models_ready(spark, data_dir)


def recommend_for_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New categories for each request about a client, by its own stores and dates."""
    return rules_ops.recommend_for_requests(
        recommendation_requests(spark, data_dir),
        _wh(spark, data_dir).read("canastas"),
        train_rules(spark, data_dir),
        pipeline(spark, data_dir).categories,
    )


def backtest_recommendations(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Recommend from the baskets before a date and count what clients bought from it on."""
    baskets = _wh(spark, data_dir).read("canastas")
    past = baskets.where(F.col("fecha") < F.lit(cut))
    rules = rules_ops.train_rules(rules_ops.multi_category_baskets(past))
    return insights.hits_by_rank(rules_ops.recommend(insights.past_and_later(baskets, cut), rules))


def evaluate_cluster_counts(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    """Within-cluster spread and silhouette of the clients for several cluster counts."""
    found = seg.compare_cluster_counts(standardize_features(spark, data_dir), list(counts))
    return spark.createDataFrame(found, "k int, inercia double, silueta double")


def assign_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the clients who first appear in accepted uploads, by the saved model."""
    wh = ensure_segmentation(spark, data_dir)
    model = json.loads(fs.read_text(spark, wh.path("models/segmentation.json")))
    lines = accepted_lines(spark, data_dir).select(
        F.col("upload_id").cast("string").alias("source_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("linea").alias("value"),
    )
    clients = aggregates.por_cliente(pipeline(spark, data_dir, raw=lines).tickets)
    new = clients.join(wh.read("por_cliente").select(*seg.KEYS), seg.KEYS, "left_anti")
    scaling = {c: (s["mean"], s["deviation"]) for c, s in model["scaling"].items()}
    return seg.place_clients(new, scaling, model["centroids_z"])


def segment_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer segment buys more of than the average client."""
    units = _wh(spark, data_dir).read("lines")
    return insights.segment_categories(units, segment_customers(spark, data_dir), pipeline(spark, data_dir).categories)


def mine_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules from every frequent set of categories."""
    return insights.mine_category_rules(_baskets(spark, data_dir))


def regenerate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forced rebuild of every table, then retraining; the run summary."""
    wh = warehouse_for(spark, data_dir)
    build_aggregates(spark, data_dir, force=True, warehouse=wh)
    train_models_on(spark, wh, force=True)
    return wh.read("meta")


def segmentation_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles, scatter sample and model summary in one response:
    one row per part with its rows as JSON."""
    wh = ensure_segmentation(spark, data_dir)
    assignment = wh.read_any("segmentacion_clientes")
    por_cliente = wh.read("por_cliente")
    parts = {
        "perfiles": seg.cluster_profiles(assignment.select(*seg.KEYS, "cluster_id"), por_cliente),
        "scatter": exact_sample(assignment.select(*seg.KEYS, "cluster_id", "pc1", "pc2"), SCATTER_POINTS, seg.KEYS),
        "resumen": assignment.agg(
            F.count(F.lit(1)).alias("n_clientes"), F.lit(seg.N_CLUSTERS).alias("n_clusters")
        ),
    }
    out = None
    for i, (name, df) in enumerate(parts.items()):
        row = df.agg(
            F.count(F.lit(1)).alias("filas"), F.to_json(F.collect_list(F.struct(*df.columns))).alias("datos")
        ).select(F.lit(i + 1).alias("orden"), F.lit(name).alias("seccion"), "filas", "datos")
        out = row if out is None else out.unionByName(row)
    return out
