"""Cluster trends by rank trajectory, such as a fading spike or a slow climb."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ranktide.analytics.movements import SESSION_GAP
from ranktide.operators.listings import clamped_listings
from ranktide.operators.spans import as_spans, assign_span_numbers
from ranktide.sources.workspace import materialize

QUARTERS = ("q1", "q2", "q3", "q4")


def compute_session_shapes(history: DataFrame, min_listings: int = 8) -> DataFrame:
    """Compute the mean rank in each quarter of a session's listings, for sessions with at least ``min_listings``."""
    keys = ["feed_id", "title"]
    ranks_by_time = sort_array(collect_list(struct("run_ts", "rank_num")))["rank_num"]
    slots = assign_span_numbers(
        as_spans(clamped_listings(history), "run_ts"),
        keys,
        SESSION_GAP,
        ranks_by_time.alias("ranks"),
    )

    running_window = Window.partitionBy(*keys, "span_no").orderBy("slot")
    session_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slot_size = size("ranks")
    quarter = floor(len(QUARTERS) * (col("before") + col("index")) / col("listings"))
    quarter_means = (
        avg(when(quarter == i, col("rank_num"))).alias(name)
        for i, name in enumerate(QUARTERS)
    )
    return (
        slots.withColumns(
            {
                "listings": F.sum(slot_size).over(session_window),
                "before": F.sum(slot_size).over(running_window) - slot_size,
            }
        )
        .where(col("listings") >= min_listings)
        .select("*", posexplode("ranks").alias("index", "rank_num"))
        .groupBy(*keys, "span_no")
        .agg(F.min("first_ts").alias("first_run_ts"), *quarter_means)
        .drop("span_no")
    )


def cluster_session_shapes(
    history: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Return :func:`compute_session_shapes` with a k-means ``cluster``, numbered from best to worst mean rank."""
    shapes = materialize(compute_session_shapes(history))
    if len(shapes.select(*QUARTERS).distinct().take(2)) < 2:
        return shapes.withColumn("cluster", lit(0))
    features_df = shapes.select(array_to_vector(array(*QUARTERS)).alias("features"))
    centers = sorted(
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01)
        .fit(features_df)
        .clusterCenters(),
        key=sum,
    )
    distances = array(
        *(
            sum(
                (col(name) - float(coord)) ** 2
                for name, coord in zip(QUARTERS, center, strict=True)
            )
            for center in centers
        )
    )
    return shapes.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
