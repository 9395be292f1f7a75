"""Stream stored rows as their files arrive, or replay them one period at a time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas, storage
from spokewise.functions.clock import epoch_seconds, floor_to
from spokewise.session import overridden, create_scratch_dir
from spokewise.sources.files import bounded_stream_reader

# For up to this many deliveries, tasks keep a file open per delivery to avoid a shuffle or sort.
OPEN_FILES = 32


def stream_parquet_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`. By default, each batch reads all available files."""
    if files_per_batch:
        return bounded_stream_reader(spark, schema, files_per_batch).parquet(path)
    return storage.file_stream_reader(spark, schema).parquet(path)


def stream_readings(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings for jobs whose results depend on batch boundaries."""
    return stream_parquet_files(spark, path, schemas.READING_SCHEMA, files_per_batch)


def stream_bounded_readings(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings in size-limited batches, for jobs that are unaffected by batch boundaries."""
    return bounded_stream_reader(
        spark, schemas.READING_SCHEMA, files_per_batch
    ).parquet(path)


class DeliveryReplay:
    """A replay that groups rows into one delivery per `seconds`-long window of `arrival_col`.

    A delivery is a folder of any number of files, moved into the stream's inbox by a single rename.
    """

    def __init__(self, rows: DataFrame, seconds: int, arrival_col: str = "received_at"):
        self._spark = rows.sparkSession
        scratch_dir = create_scratch_dir(self._spark)
        self._waiting = f"{scratch_dir}/waiting"
        self.inbox = storage.make_folder(self._spark, f"{scratch_dir}/inbox")
        windowed_df = rows.withColumn(
            "start", floor_to(epoch_seconds(arrival_col), seconds)
        )
        if windowed_df.select("start").distinct().count() <= OPEN_FILES:
            settings = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES + 1)}
        else:
            windowed_df = windowed_df.hint("rebalance", "start")
            settings = {}
        with overridden(self._spark, settings):
            windowed_df.write.parquet(self._waiting, partitionBy="start")

    def __iter__(self) -> Iterator[int]:
        """Deliver each remaining window in order, then yield its start time in epoch seconds."""
        starts = storage.list_partition_values(self._spark, self._waiting, "start")
        for start in sorted(map(int, starts)):
            partition = f"start={start}"
            storage.move(
                self._spark, f"{self._waiting}/{partition}", f"{self.inbox}/{partition}"
            )
            yield start
