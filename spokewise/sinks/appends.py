"""Staged commits that hide partial writes from readers, and idempotent appends."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokewise import storage

COMMIT_MARKER = "_COMMITTED"


def is_committed(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, f"{folder}/{COMMIT_MARKER}")


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path, and commit it as `folder` if the block succeeds.

    The path is a hidden sibling that Spark's readers skip. Directory renames are not atomic on
    object stores, so a commit marker is written last to signal completion. An uncommitted directory
    left by an interrupted run is preserved under a hidden name.
    """
    parent = folder.rpartition("/")[0]
    attempt_id = uuid4().hex
    yield f"{parent}/_staging-{attempt_id}"
    if storage.exists(spark, folder) and not is_committed(spark, folder):
        storage.move(spark, folder, f"{parent}/_unfinished-{attempt_id}")
    storage.move(spark, f"{parent}/_staging-{attempt_id}", folder)
    storage.write_file(spark, f"{folder}/{COMMIT_MARKER}")


def filter_new_rows(path: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not already in the Parquet table at `path`.

    The first key is an id that increases over time. Only its range in `df` is read from the table.
    """
    spark, id_column = df.sparkSession, col(keys[0])
    if not storage.exists(spark, path):
        return df
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    existing_df = (
        spark.read.schema(df.schema)
        .parquet(path)
        .filter(id_column.between(min_id, max_id))
    )
    return df.join(existing_df.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows selected by `filter_new_rows` to a table, and return the full table.

    A rerun after a failure adds only the missing rows. Concurrent writers are not supported.
    """
    filter_new_rows(path, df, keys).write.parquet(
        path, "append", list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
