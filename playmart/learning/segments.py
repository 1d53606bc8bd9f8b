"""Listener segmentation by time-of-day listening pattern."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, floor

from playmart.functions.clock import utc_hour
from playmart.functions.events import is_logged_in, is_play
from playmart.session import materialize

log = logging.getLogger(__name__)

# One column per six-hour daypart, starting at midnight UTC.
SHARE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")

# Stop iterating when the relative decrease in cost falls below this threshold.
_CONVERGENCE_TOLERANCE = 0.002


def compute_daypart_shares(events_df: DataFrame) -> DataFrame:
    """Compute the share of each user's plays in each six-hour daypart."""
    return (
        events_df.where(is_play() & is_logged_in())
        .withColumn("quarter", floor(utc_hour() / 6))
        .groupBy(expr("userid AS user_id"))
        .agg(
            *(
                expr(f"count_if(quarter = {i}) / count(*) AS {name}")
                for i, name in enumerate(SHARE_COLUMNS)
            )
        )
    )


def segment_listeners(events_df: DataFrame, max_iterations: int = 30) -> DataFrame:
    """Return each user's daypart shares and ``segment``, one of four k-means clusters.

    Clusters are initialised by each user's dominant daypart. The cost never increases, so the
    result is never worse than that baseline, which the random initialisation of Spark's KMeans
    cannot guarantee. Each iteration runs one aggregation and collects at most four rows.
    """
    shares_df = materialize(compute_daypart_shares(events_df))
    centroids = [
        [float(share_col == dominant_col) for share_col in SHARE_COLUMNS]
        for dominant_col in SHARE_COLUMNS
    ]
    cost = float("inf")
    for _ in range(max_iterations):
        clusters = (
            _assign_clusters(shares_df, centroids)
            .groupBy("segment")
            .agg(
                array(*map(avg, SHARE_COLUMNS)).alias("centre"),
                F.sum("distance").alias("cost"),
                F.max(array("distance", *SHARE_COLUMNS)).alias("outlier"),
            )
            .collect()
        )
        if not clusters:
            break
        # Reseed empty clusters with the user farthest from their assigned centroid.
        _, *outlier = max(cluster.outlier for cluster in clusters)
        means = {cluster.segment: cluster.centre for cluster in clusters}
        centroids = [
            means.get(segment, outlier) for segment in range(len(SHARE_COLUMNS))
        ]
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if cost >= (1 - _CONVERGENCE_TOLERANCE) * previous_cost:
            break
    else:
        log.warning("the segments have not settled after %d steps", max_iterations)
    return _assign_clusters(shares_df, centroids).drop("distance")


def _assign_clusters(shares_df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    distances_sql = ", ".join(
        " + ".join(
            f"pow({share_col} - {value!r}D, 2)"
            for share_col, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return shares_df.withColumn(
        "distances", expr(f"array({distances_sql})")
    ).selectExpr(
        *shares_df.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
        "array_min(distances) AS distance",
    )
