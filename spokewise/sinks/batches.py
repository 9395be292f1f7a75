"""Idempotent `foreachBatch` sinks that write each batch once, even if a restart replays it."""

import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from spokewise import storage
from spokewise.functions.clock import HOUR
from spokewise.sinks.appends import is_committed, staged
from spokewise.sinks.versions import VersionStore

# Buckets wrap around after this many periods, which caps the folders outlier timestamps can create.
NUM_BUCKETS = 1024
ALL_BUCKETS = range(NUM_BUCKETS)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within a `with` block so that multiple writes compute it only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def time_bucket(seconds: Column | str, period: int) -> Column:
    """Return the `BucketedLog` bucket (the `part` column) for a time in epoch seconds."""
    return (pmod(seconds, lit(NUM_BUCKETS * period)) / period).cast("int")


def collect_buckets(df: DataFrame) -> set[int]:
    return set(df.agg(collect_set("part")).first()[0])


class BatchLog:
    """An append-only Parquet table with one `batch=N` partition per batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._written: set[int] = set()
        self.root = storage.make_folder(spark, root)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def _read(self, *folders: str) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return df if folders else df.limit(0)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def has(self, batch_id: int) -> bool:
        return is_committed(self._spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return the stored rows."""
        if self.has(batch_id):
            # Stateful operators commit their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
        else:
            with staged(self._spark, self._folder(batch_id)) as staging_dir:
                self._write(df, staging_dir)
            self._written.add(batch_id)
        return self._read(self._folder(batch_id))

    def read(self) -> DataFrame:
        return self._read(self.root)

    def follow(self) -> DataFrame:
        """Read the log as a stream."""
        return storage.file_stream_reader(self._spark, self._schema).parquet(self.root)


class BucketedLog(BatchLog):
    """A log partitioned by bucket (`part`), so that a batch reads only the buckets it needs.

    It holds streaming state without loading it into the executors' state stores.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        super().__init__(spark, root, schema)
        self._parts: dict[int, set[int]] = {}

    def _write(self, df: DataFrame, folder: str) -> None:
        df.hint("rebalance", "part").write.parquet(folder, partitionBy="part")

    def batches(self, below: float = float("inf")) -> list[int]:
        batch_ids = map(
            int, storage.list_partition_values(self._spark, self.root, "batch")
        )
        return [batch_id for batch_id in batch_ids if batch_id < below]

    def parts(self, batch_id: int) -> set[int]:
        if batch_id not in self._parts:
            buckets = storage.list_partition_values(
                self._spark, self._folder(batch_id), "part"
            )
            self._parts[batch_id] = set(map(int, buckets))
        return self._parts[batch_id]

    def read_places(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given (batch ID, bucket) partitions."""
        return self._read(
            *(f"{self._folder(batch)}/part={bucket}" for batch, bucket in partitions)
        )

    def read_parts(
        self, batches: Iterable[int], buckets: Collection[int] = ALL_BUCKETS
    ) -> DataFrame:
        partitions = (
            (batch, b) for batch in batches for b in self.parts(batch) if b in buckets
        )
        return self.read_places(partitions)

    def append_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return rows deduplicated across batches. Duplicates must share a bucket."""
        with cached(df.distinct()) as incoming_df:
            seen_df = self.read_parts(
                self.batches(below=batch_id), collect_buckets(incoming_df)
            )
            condition = [
                incoming_df[name].eqNullSafe(seen_df[name]) for name in seen_df.columns
            ]
            return self.append(
                incoming_df.join(seen_df, condition, "left_anti"), batch_id
            )

    def forget_all_but(self, retained_ids: Collection[int], below: int) -> None:
        """Delete the batches before `below` that this instance wrote, except `retained_ids`."""
        for batch_id in {batch for batch in self._written if batch < below} - set(
            retained_ids
        ):
            self._written.remove(batch_id)
            storage.remove(self._spark, self._folder(batch_id))
            self._parts.pop(batch_id, None)


class BatchMetadata:
    """Small JSON metadata that each batch persists for the next one."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionStore(spark, root, retire_after=0)

    def before(self, batch_id: int | None = None) -> dict:
        folder = self._versions.current(below=batch_id)
        return (
            json.loads(storage.read_file(self._spark, f"{folder}/notes.json"))
            if folder
            else {}
        )

    def save(self, metadata: dict, batch_id: int) -> None:
        if not self._versions.has(batch_id):
            self._versions.publish_file(
                "notes.json", json.dumps(metadata).encode(), batch_id
            )


class StateTable:
    """A versioned Parquet table that each batch derives from the previous batch's version.

    Use it for state that streaming aggregations cannot express, or that is fully rewritten after
    every batch anyway. Superseded versions stay readable for `retire_after` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        retire_after: float = HOUR,
    ):
        self._versions = VersionStore(spark, root, retire_after)
        self._schema = schema
        self.root = root

    def before(self, batch_id: int) -> DataFrame:
        return self._versions.read(self._schema, below=batch_id)

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's version unless it is already committed, and return the stored rows."""
        if self._versions.has(batch_id):
            df.write.format("noop").mode("append").save()
            return self.before(batch_id + 1)
        return self._versions.store(df, batch_id)

    def read(self) -> DataFrame:
        return self._versions.read(self._schema)


class BucketedStateTable:
    """A state table in which each batch rewrites only the buckets that it updates."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._log = BucketedLog(spark, f"{root}/parts", schema)
        self._notes = BatchMetadata(spark, f"{root}/homes")

    def _homes(self, batch_id: int | None) -> dict[int, int]:
        """Return the manifest that maps each bucket to the batch that last wrote it."""
        return {
            int(bucket): batch for bucket, batch in self._notes.before(batch_id).items()
        }

    def before(
        self, batch_id: int | None, buckets: Collection[int] = ALL_BUCKETS
    ) -> DataFrame:
        manifest = self._homes(batch_id).items()
        return self._log.read_places(
            (batch, b) for b, batch in manifest if b in buckets
        )

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the buckets present in `df` and return the full table."""
        manifest = self._homes(batch_id)
        self._log.append(df, batch_id)
        self._notes.save(
            manifest | dict.fromkeys(self._log.parts(batch_id), batch_id), batch_id
        )
        self._log.forget_all_but(manifest.values(), below=batch_id)
        return self.before(batch_id + 1)

    def read(self) -> DataFrame:
        return self.before(None)
