"""Readers for the tables in a data folder, each stored as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas, storage

POLLED_FEEDS = ("status", "info", "coast", "inland")
NETWORK_FEEDS = ("coast", "inland")
CITY_FEEDS = ("flat", *NETWORK_FEEDS)
FEEDS = (*POLLED_FEEDS, "flat")

TABLES = {
    "station_readings": schemas.READING_SCHEMA,
    **{f"{feed}_messages": schemas.MESSAGE_SCHEMA for feed in FEEDS},
    "poll_responses": schemas.POLL_SCHEMA,
    "snapshot_files": schemas.SNAPSHOT_FILE_SCHEMA,
    "listener_events": schemas.LISTENER_EVENT_SCHEMA,
    "cluster_files": schemas.CLUSTER_FILE_SCHEMA,
}

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition data read from `path` across all cores if the scan would leave most idle.

    Feed text compresses about 50x, so a few megabytes on disk take seconds to parse.
    Input large enough to use all cores is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if storage.is_smaller_than(spark, path, cores * MIN_SPLIT_BYTES, MIN_SPLIT_BYTES):
        return df.repartition(cores, key)
    return df


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read large text payloads for parallel parsing. The first column must be a unique ID."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, table_path(data_dir, name), df.columns[0])


def read_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> dict[str, DataFrame]:
    """Read the stored messages of each given feed."""
    return {
        feed: read_for_parsing(spark, data_dir, f"{feed}_messages") for feed in feeds
    }


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")
