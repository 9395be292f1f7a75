"""File filtering and batch size limits for file sources."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spokewise import storage

# Default per-core batch size limit. Remaining input is deferred to the next batch.
BATCH_BYTES_PER_CORE = 32 << 20

# A hash that identifies a row's source file. It changes when the file is replaced.
FILE_ID = (
    "xxhash64(regexp_replace(_metadata.file_path, '^[^/]*/+', ''),"
    " _metadata.file_size, _metadata.file_modification_time)"
)


def exclude_files(df: DataFrame, file_ids: Iterable[int]) -> DataFrame:
    """Exclude files from a table or stream. Spark prunes them at listing time, so none is opened."""
    id_literals = ", ".join(f"{file_id}L" for file_id in file_ids)
    return df.filter(f"{FILE_ID} NOT IN ({id_literals})") if id_literals else df


def bounded_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits batches by bytes, or by file count if given."""
    reader = storage.file_stream_reader(spark, schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
