"""Customer segmentation: standardised features, k-means, PCA and profiles.

Feature statistics (means, deviations, the 4 x 4 covariance) are computed by
distributed aggregates; only those few numbers reach the driver, where they
become literals of the per-row expressions. K-means is MLlib's, restarted
with several seeds; the run with the lowest within-cluster sum of squares
wins. Everything per client stays on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["n_transacciones", "unidades", "n_categorias", "frecuencia_semanal"]
Z_FEATURES = [f"z_{c}" for c in FEATURES]
KEYS = ["id_tienda", "id_cliente"]

N_CLUSTERS = 4
FIRST_SEED = 42
RESTARTS = 10
MIN_CLIENTS = 40

# Segment labels, in the order the rules try them.
LABEL_INTENSIVE = "Clientes intensivos"
LABEL_FREQUENT = "Visitas frecuentes, canasta moderada"
LABEL_DIVERSE = "Alta diversidad de categorías"
LABEL_OCCASIONAL = "Compradores ocasionales"

DEFAULT_CENTROIDS = [
    (-0.5, -0.5, -0.5, -0.5),
    (0.0, 0.0, 0.0, 0.0),
    (1.0, 1.0, 1.0, 1.0),
    (4.0, 4.0, 4.0, 4.0),
]


class TooFewClients(ValueError):
    pass


def complete_clients(por_cliente: DataFrame) -> DataFrame:
    return por_cliente.dropna(subset=FEATURES)


def feature_scaling(clients: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of every feature."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    stats = list(clients.agg(*aggs).first())
    return {c: (stats[2 * i] or 0.0, stats[2 * i + 1] or 0.0) for i, c in enumerate(FEATURES)}


def scale_features(
    clients: DataFrame, scaling: dict[str, tuple[float, float]], keep: list[str] | None = None
) -> DataFrame:
    """Keys, kept columns and z = (x - mean) / deviation per feature (0 when constant)."""
    z = [
        ((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)).alias(f"z_{c}")
        for c, (mean, sd) in scaling.items()
    ]
    return clients.select(*KEYS, *(keep or []), *z)


def standardize_features(por_cliente: DataFrame) -> DataFrame:
    """z = (x - mean) / population deviation per feature (0 when constant)."""
    clients = complete_clients(por_cliente)
    return scale_features(clients, feature_scaling(clients))


def _vectors(z: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(z)


def _converged(kmeans: KMeans, data: DataFrame, iterations: int = 100):
    model = kmeans.setMaxIter(iterations).fit(data)
    if model.summary.numIter < iterations:
        return model
    return _converged(kmeans, data, 10 * iterations)


def fit_kmeans(z: DataFrame, k: int = N_CLUSTERS, first_seed: int = FIRST_SEED, restarts: int = RESTARTS):
    """The k-means model with the lowest training cost over ``restarts`` seeds.

    Each run iterates until no centre moves by more than 1e-9, so its
    assignment is a fixed point of Lloyd's algorithm up to that tolerance; a
    run that uses up its iterations is repeated with ten times as many. The training vectors are persisted for the restarts.
    """
    data = _vectors(z).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = None
        for seed in range(first_seed, first_seed + restarts):
            model = _converged(KMeans(k=k, seed=seed, tol=1e-9, featuresCol="features"), data)
            cost = model.summary.trainingCost
            if best is None or cost < best[0] - 1e-9:
                best = (cost, model)
        return best[1]
    finally:
        data.unpersist()


def renumber_clusters(assigned: DataFrame) -> DataFrame:
    """Replace ``raw_id`` by a ``cluster_id`` ordered by the members' mean raw
    n_transacciones, then mean raw unidades.

    The per-cluster means are a few rows; the renumbering becomes a literal
    array indexed by the raw cluster id.
    """
    means = (
        assigned.groupBy("raw_id")
        .agg(F.avg("n_transacciones").alias("t"), F.avg("unidades").alias("u"))
        .collect()
    )
    order = sorted(means, key=lambda r: (r["t"], r["u"], r["raw_id"]))
    new_id = {r["raw_id"]: i for i, r in enumerate(order)}
    size = max(new_id) + 1 if new_id else 0
    mapping = F.array(*[F.lit(new_id.get(i, -1)) for i in range(size)])
    cluster_id = F.element_at(mapping, F.col("raw_id") + 1).cast("int")
    return assigned.withColumn("cluster_id", cluster_id).drop("raw_id")


def assign_clusters(z: DataFrame, centroids=DEFAULT_CENTROIDS, keep: list[str] | None = None) -> DataFrame:
    """Keys, kept columns and the nearest given centroid (squared Euclidean), ties to the lower index."""
    dists = [
        sum(((F.col(zc) - F.lit(float(c[j]))) ** 2 for j, zc in enumerate(Z_FEATURES)), F.lit(0.0))
        for c in centroids
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        idx = F.when(dists[i] == best, F.lit(i)).otherwise(idx)
    return z.select(*KEYS, *(keep or []), idx.cast("int").alias("cluster_id"), best.alias("distancia2"))


def centroids_of(assigned: DataFrame) -> list[list[float]]:
    """Mean z values of the members of each cluster, in order of cluster_id."""
    rows = assigned.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in Z_FEATURES]).orderBy("cluster_id").collect()
    return [[r[c] for c in Z_FEATURES] for r in rows]


def place_clients(clients: DataFrame, scaling: dict[str, tuple[float, float]], centroids: list[list[float]]) -> DataFrame:
    """Assign clients that a model has not seen, by its scaling and centroids alone.

    A feature that was constant among the model's clients is only shifted.
    """
    fixed = {c: (mean, deviation or 1.0) for c, (mean, deviation) in scaling.items()}
    return assign_clusters(scale_features(clients, fixed), centroids, keep=Z_FEATURES).drop("distancia2")


def compare_cluster_counts(z: DataFrame, counts: list[int], restarts: int = 5) -> list[tuple[int, float, float]]:
    """Spread within the clusters and silhouette for several cluster counts.

    The silhouette uses squared distances, whose means follow from each cluster's
    sums, so no pairs of clients are compared. A count needs ten clients a cluster
    and as many different ones as clusters.
    """
    data = _vectors(z).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clients, different = data.count(), data.select(*Z_FEATURES).distinct().limit(max(counts)).count()
        silhouette = ClusteringEvaluator(distanceMeasure="squaredEuclidean")
        found = []
        for k in counts:
            if clients >= 10 * k and different >= k:
                model = fit_kmeans(z, k, restarts=restarts)
                found.append((k, float(model.summary.trainingCost), silhouette.evaluate(model.transform(data))))
        return found
    finally:
        data.unpersist()


def pca_axes(z: DataFrame) -> np.ndarray:
    """4 x 2 matrix of the two leading principal axes, signs fixed so that
    each axis's largest-magnitude component is positive."""
    model = PCA(k=2, inputCol="features", outputCol="pca").fit(_vectors(z))
    axes = model.pc.toArray().copy()
    for j in range(axes.shape[1]):
        i = int(np.argmax(np.abs(axes[:, j])))
        if axes[i, j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def project(z: DataFrame, axes: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """Keys, kept columns and the place on both axes."""

    def dot(j: int) -> Column:
        return sum((F.col(zc) * F.lit(float(axes[i, j])) for i, zc in enumerate(Z_FEATURES)), F.lit(0.0))

    return z.select(*(keep or KEYS), dot(0).alias("pc1"), dot(1).alias("pc2"))


def pca_projection(z: DataFrame) -> DataFrame:
    return project(z, pca_axes(z))


def denormalize_centroids(assignment: DataFrame, por_cliente: DataFrame) -> DataFrame:
    """Mean raw features per cluster."""
    return (
        assignment.select(*KEYS, "cluster_id")
        .join(por_cliente.select(*KEYS, *FEATURES), KEYS)
        .groupBy("cluster_id")
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES])
    )


def label_clusters(centroids: DataFrame) -> DataFrame:
    """Label each centroid by comparing it with the median over centroids.

    The median over the (four) centroid rows comes from a window; the middle
    two are averaged by the interpolating percentile.
    """
    everyone = Window.partitionBy()
    med = {c: F.percentile(F.col(c), F.lit(0.5)).over(everyone) for c in FEATURES}
    label = (
        F.when((F.col("n_transacciones") >= med["n_transacciones"]) & (F.col("unidades") >= med["unidades"]),
               F.lit(LABEL_INTENSIVE))
        .when(F.col("frecuencia_semanal") >= med["frecuencia_semanal"], F.lit(LABEL_FREQUENT))
        .when(F.col("n_categorias") >= med["n_categorias"], F.lit(LABEL_DIVERSE))
        .otherwise(F.lit(LABEL_OCCASIONAL))
    )
    return centroids.select("cluster_id", label.alias("etiqueta"))


def cluster_profiles(assignment: DataFrame, por_cliente: DataFrame) -> DataFrame:
    """Size, share, rounded mean features and label of each cluster."""
    centroids = denormalize_centroids(assignment, por_cliente)
    sizes = assignment.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_clientes"))
    total = F.sum("n_clientes").over(Window.partitionBy())
    # Both sides have one row per cluster (four rows).
    prof = sizes.join(F.broadcast(centroids), "cluster_id").join(
        F.broadcast(label_clusters(centroids)), "cluster_id"
    )
    return prof.select(
        "cluster_id",
        "n_clientes",
        F.round(F.lit(100.0) * F.col("n_clientes") / total, 1).alias("porcentaje"),
        F.round("n_transacciones", 1).alias("n_transacciones"),
        F.round("unidades", 1).alias("unidades"),
        F.round("n_categorias", 1).alias("n_categorias"),
        F.round("frecuencia_semanal", 2).alias("frecuencia_semanal"),
        "etiqueta",
    ).orderBy("cluster_id")
