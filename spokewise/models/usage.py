"""Cluster stations by their daily usage profiles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    sqrt,
    struct,
    zip_with,
)

from spokewise.functions.clock import hour_of_day
from spokewise.plans.readings import (
    HAS_VALID_COUNTS,
    deduplicate_readings,
    drop_null_keys,
)
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.versions import VersionStore
from spokewise.sources.tables import read_readings

HOURS = range(24)
KMEANS_N_INIT = 3
MEAN_PROFILES_SCHEMA = "cluster int, mean_profile array<double>"


def build_usage_profiles(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Build each station's `profile`: its mean-centred fill ratio for each hour of the day.

    Subtracting the mean isolates the daily pattern. Hours without readings are imputed with the mean.
    """
    capacity = "(bigint(bikes_available) + docks_available)"
    fill_ratios = drop_null_keys(
        readings.filter(f"{HAS_VALID_COUNTS} AND {capacity} > 0")
    ).withColumns(
        {
            "hour": hour_of_day("last_updated"),
            "fill": expr(f"bikes_available / {capacity}"),
        }
    )
    return (
        deduplicate_readings(fill_ratios, "station_id", "hour", "fill")
        .groupBy("station_id", "hour")
        .agg(avg("fill").alias("fill"))
        .groupBy("station_id")
        .agg(
            count("*").cast("int").alias("hours_seen"),
            avg("fill").alias("average"),
            map_from_entries(collect_list(struct("hour", "fill"))).alias("fills"),
        )
        .filter(col("hours_seen") >= min_hours)
        .selectExpr(
            "station_id",
            "hours_seen",
            "transform(sequence(0, 23), hour -> coalesce(fills[hour] - average, 0d)) AS profile",
        )
    )


def _euclidean_distance(profile: Column | str, other: Column | str) -> Column:
    squared_diffs = zip_with(profile, other, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _fit_best_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost of several k-means fits. One run may waste a cluster on an outlier."""
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, maxIter=100, solver="row")
    with ThreadPoolExecutor(KMEANS_N_INIT) as pool:
        models = pool.map(
            lambda seed: kmeans.fit(vectors, {kmeans.seed: seed}), range(KMEANS_N_INIT)
        )
        return min(models, key=lambda model: model.summary.trainingCost)


def fit_clusters(
    profiles: DataFrame, model: VersionStore, num_clusters: int = 4
) -> DataFrame:
    """Cluster stations with k-means and store each cluster's centroid (mean profile).

    Returns each station's `cluster` and its `distance` from that cluster's centroid.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        assignments = _fit_best_kmeans(vectors, num_clusters).transform(vectors)
    mean_profile = array(*(expr(f"avg(profile[{hour}])") for hour in HOURS))
    centroids = model.store(
        assignments.groupBy("cluster").agg(mean_profile.alias("mean_profile"))
    )
    distance = _euclidean_distance("profile", "mean_profile").alias("distance")
    return assignments.join(broadcast(centroids), "cluster").select(
        "station_id", "hours_seen", "cluster", distance
    )


def assign_clusters(profiles: DataFrame, model: VersionStore) -> DataFrame:
    """Assign new stations to the cluster with the nearest stored centroid."""
    candidates = [
        struct(
            _euclidean_distance("profile", lit(centroid.mean_profile)).alias(
                "distance"
            ),
            lit(centroid.cluster).alias("cluster"),
        )
        for centroid in model.read(MEAN_PROFILES_SCHEMA).collect()
    ]
    if not candidates:
        raise ValueError(f"no mean profiles are stored in {model.root}")
    return profiles.withColumn("nearest", array_min(array(*candidates))).select(
        "station_id", "hours_seen", "nearest.cluster", "nearest.distance"
    )


def learn(readings: DataFrame, folder: str) -> None:
    fit_clusters(
        build_usage_profiles(readings), VersionStore(readings.sparkSession, folder)
    )


def apply(readings: DataFrame, folder: str) -> DataFrame:
    return assign_clusters(
        build_usage_profiles(readings), VersionStore(readings.sparkSession, folder)
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four usage clusters based on their historical readings."""
    model = VersionStore(spark, create_work_dir(spark, "usage-kinds"))
    return fit_clusters(build_usage_profiles(read_readings(spark, data_dir)), model)
