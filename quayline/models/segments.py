"""Client segmentation with k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayline.functions.amounts import to_money
from quayline.operators.relational import aggregate_by
from quayline.operators.scratch import materialize, materialize_with_count
from quayline.sources.tables import Source, open_tables
from quayline.sources.views import paid_bookings

_FEATURES = ("log1p(tickets)", "log1p(manifests)", "log1p(greatest(spent, 0))")


def segment_clients(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Segment paying clients by k-means on ticket count, manifest count and total spend.

    The features are log-transformed and standardized so that a few large agencies do not
    dominate the clusters.
    """
    db = open_tables(spark, source)
    totals = aggregate_by(
        paid_bookings(db),
        ["clientid"],
        tickets="count_if(kind = 'ticket')",
        manifests="count_if(kind = 'manifest')",
        spent=to_money("sum(price)"),
    )
    clients = materialize(totals.join(db.shipclient, "clientid", "left_semi"))
    features_df = clients.selectExpr("*", f"{_standardize_features(clients)} AS point")
    # Collapse clients with identical feature vectors into one weighted point.
    points, num_points = materialize_with_count(
        aggregate_by(features_df, ["point"], clients="count(*)")
    )
    num_clusters = min(segments, num_points)
    if num_clusters < 2:
        return clients.withColumn("segment", lit(0))

    estimator = KMeans(k=num_clusters, weightCol="clients", seed=0, maxIter=200)
    centres = estimator.fit(
        points.withColumn("features", array_to_vector("point"))
    ).clusterCenters()
    centres = fill_empty_clusters(
        points, [centre.tolist() for centre in centres], num_clusters
    )
    return features_df.selectExpr(
        *clients.columns, f"{_nearest_centre_sql(centres)}.segment AS segment"
    )


def fill_empty_clusters(
    points: DataFrame, centres: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Continue k-means until `num_clusters` clusters are non-empty, reseeding empty ones at the farthest point.

    Each iteration lowers the squared error, which guarantees termination. Centres that have already
    converged with no empty cluster are returned after one pass.
    """
    mean_sql = ", ".join(
        f"sum(point[{axis}] * clients) / sum(clients)"
        for axis in range(len(centres[0]))
    )
    while True:
        assigned = points.selectExpr(
            "*", f"inline(array({_nearest_centre_sql(centres)}))"
        )
        cluster_stats = aggregate_by(
            assigned,
            ["segment"],
            mean=f"array({mean_sql})",
            farthest="max(struct(distance, point))",
        )
        cluster_stats = sorted(cluster_stats.collect())
        means = [cluster.mean for cluster in cluster_stats]
        if len(means) < num_clusters:
            means.append(max(cluster.farthest for cluster in cluster_stats).point)
        elif np.allclose(means, centres, atol=1e-3):
            return centres
        centres = means


def _nearest_centre_sql(centres: list[list[float]]) -> str:
    """Build SQL for the squared `distance` from `point` to the nearest centre, and that centre's `segment`."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - ({coord}D), 2)" for axis, coord in enumerate(centre)
        )
        for centre in centres
    )
    candidates = (
        f"struct({distance} AS distance, {segment} AS segment)"
        for segment, distance in enumerate(distances)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _standardize_features(clients: DataFrame) -> str:
    moments = clients.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    z_scores = [
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, moments)
    ]
    return f"array({', '.join(z_scores)})"
