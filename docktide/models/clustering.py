"""Clustering of stations into types, such as home, work and leisure, by daily occupancy pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.clock import HOURS_PER_DAY
from docktide.functions.measures import has_occupancy, occupancy
from docktide.session import checkpoint
from docktide.sources.schemas import STATION_KEY


def daily_occupancy_patterns(
    readings: DataFrame, zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Compute mean-centred hourly occupancy for each station with data in all 24 local hours."""
    hourly = (
        readings.filter(F.isnotnull("station_id") & has_occupancy())
        .groupBy(*STATION_KEY, clock.hour_in("hour_match", zone).alias("local_hour"))
        .agg(F.avg(occupancy()).alias("occupancy"))
    )
    stations = hourly.groupBy(STATION_KEY).agg(
        F.expr("sort_array(collect_list((local_hour, occupancy))).occupancy AS means")
    )
    # Sum in hour order so that stations with equal means get bit-identical patterns.
    daily_mean = (
        F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY
    )
    centred = F.zip_with(
        "means", F.array_repeat(daily_mean, HOURS_PER_DAY), lambda a, b: a - b
    )
    complete = stations.filter(F.size("means") == HOURS_PER_DAY)
    return complete.select(*STATION_KEY, centred.alias("rhythm"))


def cluster_occupancy_patterns(
    patterns: DataFrame, k: int = 4, starts: int = 3
) -> DataFrame:
    """Return each station's k-means ``cluster``, range (``swing``) and ``distance`` to the centroid.

    Keeps the best of ``starts`` initialisations, since one may converge to a poor local optimum.
    """
    assigned = _assign_clusters(checkpoint(patterns), k, starts)
    means = F.array(*(F.expr(f"avg(rhythm[{hour}])") for hour in range(HOURS_PER_DAY)))
    centroids = assigned.groupBy("cluster").agg(means.alias("centre"))
    squared_diffs = F.zip_with("rhythm", "centre", lambda a, b: (a - b) * (a - b))
    return assigned.join(F.broadcast(centroids), "cluster").select(
        *STATION_KEY,
        "cluster",
        (F.array_max("rhythm") - F.array_min("rhythm")).alias("swing"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(patterns: DataFrame, k: int, starts: int) -> DataFrame:
    # k-means fails without enough initial centroids. In that case, use one cluster per pattern.
    distinct_patterns = [
        row.rhythm for row in patterns.select("rhythm").distinct().take(k + 1)
    ]
    if len(distinct_patterns) <= k:
        position = F.array_position(
            F.lit(distinct_patterns).cast("array<array<double>>"), F.col("rhythm")
        )
        return patterns.withColumn("cluster", (position - 1).cast("int"))
    points = patterns.withColumn("features", array_to_vector("rhythm"))
    models = [
        KMeans(k=k, seed=seed, initSteps=k, predictionCol="cluster").fit(points)
        for seed in range(starts)
    ]

    def get_ranking_key(model) -> tuple[int, float]:
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return k - non_empty_count, model.summary.trainingCost

    return min(models, key=get_ranking_key).transform(points)
