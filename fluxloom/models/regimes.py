"""Activity regimes: k-means clustering on the unscaled features of a training table.

Spark ML's k-means does not accept initial centroids, and random initialization may converge to a
poor solution or fewer clusters than requested. This implementation initializes from equal-frequency
flux bins, so the result is deterministic and never worse than those bins. Each iteration is one
aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, struct

from fluxloom.operators.ordering import with_row_index
from fluxloom.plans.training import HOUR_AHEAD

Point = tuple[float, ...]

_FEATURES = HOUR_AHEAD.features
_CENTROID_SQL = f"array({', '.join(f'avg({name})' for name in _FEATURES)}) AS mean"


def find_regimes(
    df: DataFrame, output_dir: str, n_regimes: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the rows into regimes and save the centroids to ``output_dir``.

    Returns ``time``, ``flux_log`` and ``regime``, numbered by ascending mean flux. Stops when an
    iteration reduces the sum of squared distances by less than the relative ``tolerance``.
    """
    centroids, cost = _init_centroids(df, n_regimes), float("inf")
    if not centroids:
        return df.select("time", "flux_log", lit(0).alias("regime"))
    while True:
        assigned = _assign_clusters(df, dict(enumerate(centroids)))
        agg_exprs = expr(_CENTROID_SQL), expr("sum(distance) AS cost")
        clusters = assigned.groupBy("regime").agg(*agg_exprs).collect()
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        new_centroids = (
            _find_farthest_point(assigned) if len(clusters) < n_regimes else []
        )
        if not new_centroids and cost >= (1 - tolerance) * previous_cost:
            break
        centroids = [tuple(cluster.mean) for cluster in clusters] + new_centroids

    sorted_clusters = sorted(clusters, key=lambda cluster: cluster.mean)
    regimes = {
        regime: centroids[cluster.regime]
        for regime, cluster in enumerate(sorted_clusters)
    }
    rows = [(regime, *centroid) for regime, centroid in regimes.items()]
    schema = ", ".join(["regime int", *(f"{name} double" for name in _FEATURES)])
    df.sparkSession.createDataFrame(rows, schema).write.parquet(f"{output_dir}/centres")
    return _assign_clusters(df, regimes).select("time", "flux_log", "regime")


def _init_centroids(df: DataFrame, n_bins: int) -> list[Point]:
    flux_bin = expr(f"position * {n_bins} div {max(df.count(), 1)}")
    indexed = with_row_index(
        df.select("time", *_FEATURES), ["flux_log", "time"], "position"
    )
    return [
        tuple(row.mean)
        for row in indexed.groupBy(flux_bin).agg(expr(_CENTROID_SQL)).collect()
    ]


def _assign_clusters(df: DataFrame, centroids: dict[int, Point]) -> DataFrame:
    """Add the nearest centroid's ID as ``regime``, and the squared ``distance`` to it.

    Ties go to the lexicographically smallest centroid, so they do not depend on cluster IDs.
    """
    cluster_ids = sorted(centroids, key=centroids.get)

    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"({f} - {x}D) * ({f} - {x}D)" for f, x in zip(_FEATURES, centroid)
        )

    distances_sql = ", ".join(
        build_distance_sql(centroids[cluster_id]) for cluster_id in cluster_ids
    )
    argmin_sql = "int(array_position(_distances, array_min(_distances)))"
    return df.withColumn("_distances", expr(f"array({distances_sql})")).selectExpr(
        "*",
        f"element_at(array({', '.join(map(str, cluster_ids))}), {argmin_sql}) AS regime",
        "array_min(_distances) AS distance",
    )


def _find_farthest_point(assigned: DataFrame) -> list[Point]:
    """Find the point farthest from its centroid, to reseed an empty cluster.

    Only clusters with at least two distinct points qualify. Returns an empty list if none do.
    """
    point = array(*_FEATURES).alias("point")
    (farthest,) = (
        assigned.groupBy("regime")
        .agg(
            F.max(struct("distance", point)).alias("farthest"),
            (F.min(point) < F.max(point)).alias("is_mixed"),
        )
        .where("is_mixed")
        .agg(F.max("farthest"))
        .first()
    )
    return [tuple(farthest.point)] if farthest else []
