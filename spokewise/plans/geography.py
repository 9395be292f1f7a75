"""Spatial analysis of stations: nearest bikes, walkable clusters and ID resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    max_by,
    regexp_replace,
    struct,
    trim,
)

from spokewise.functions.geo import has_valid_position
from spokewise.operators.proximity import POSITION, with_spatial_component, with_nearest
from spokewise.plans.availability import CAN_RENT
from spokewise.plans.readings import RECENCY_ORDER, latest_per_station
from spokewise.schemas import STATUS_COLUMNS
from spokewise.session import materialize
from spokewise.sources.tables import read_readings


def get_geolocated_stations(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading, provided that reading has a valid position."""
    stations = latest_per_station(readings, "network_id", *STATUS_COLUMNS, *POSITION)
    return materialize(stations.filter(has_valid_position()).drop(*RECENCY_ORDER))


def find_nearest_bikes(stations: DataFrame, radius: int = 2_000) -> DataFrame:
    """For each station, find the nearest other station in its network with a bike to rent."""
    rentable = stations.filter(CAN_RENT)
    candidates = rentable.select(
        "network_id", "station_id", "bikes_available", *POSITION
    )
    return with_nearest(
        stations, candidates, ["network_id"], "station_id", radius
    ).selectExpr(
        "station_id",
        "network_id",
        "bikes_available",
        "nearest.station_id AS nearest_station_id",
        "distance_m",
        "nearest.bikes_available AS nearest_bikes",
    )


def cluster_walkable_areas(stations: DataFrame, radius: int = 300) -> DataFrame:
    """Cluster stations linked by walks of up to `radius` metres and add each cluster's totals."""
    clustered = materialize(with_spatial_component(stations, ["network_id"], radius))
    areas = clustered.groupBy("network_id", "component").agg(
        F.min("station_id").alias("area_id"),
        count("*").alias("area_stations"),
        expr("sum(greatest(bikes_available, 0)) AS area_bikes"),
    )
    return clustered.join(areas, ["network_id", "component"]).select(
        "station_id", "network_id", "area_id", "area_stations", "area_bikes"
    )


def resolve_station_identities(readings: DataFrame, radius: int = 50) -> DataFrame:
    """Map each ID to the most recently used ID of the same physical station.

    IDs match if they share a network and a name, after normalizing case and spaces, and lie
    within `radius` metres of each other. Matching is transitive.
    """
    valid_readings = readings.filter(col("name").isNotNull() & has_valid_position())
    stations = latest_per_station(valid_readings, "network_id", "name", *POSITION)
    stations = stations.withColumn(
        "name", regexp_replace(trim(lower("name")), " +", " ")
    )
    blocking_keys = ["network_id", "name"]
    clustered = materialize(
        with_spatial_component(materialize(stations), blocking_keys, radius)
    )
    canonical_ids = clustered.groupBy(*blocking_keys, "component").agg(
        max_by("station_id", struct(*RECENCY_ORDER)).alias("current_station_id"),
        count("*").alias("group_size"),
    )
    return clustered.join(canonical_ids, [*blocking_keys, "component"]).select(
        "station_id", "current_station_id", "group_size"
    )


def nearest_station_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's nearest alternative with a bike to rent, within two kilometres."""
    return find_nearest_bikes(get_geolocated_stations(read_readings(spark, data_dir)))


def station_walk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each network's stations into areas connected by short walks."""
    return cluster_walkable_areas(
        get_geolocated_stations(read_readings(spark, data_dir))
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same station after a renumbering or a misspelling."""
    return resolve_station_identities(read_readings(spark, data_dir))
