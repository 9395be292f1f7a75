"""Versioned tables that can be overwritten without disrupting concurrent readers."""

import time
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from spokewise import storage
from spokewise.sinks.appends import is_committed, staged


class VersionStore:
    """A store of `version=N` folders under `root`. The highest committed version is current.

    A failed write leaves the previous version current. With `retire_after`, a version written by
    this instance is deleted once it has been superseded for that many seconds, giving readers time
    to finish. The latest two versions, and those from earlier runs, are always retained.
    """

    def __init__(
        self, spark: SparkSession, root: str, retire_after: float | None = None
    ):
        self._spark = spark
        self._retire_after = retire_after
        self._written: list[tuple[str, float]] = []
        self.root = root.rstrip("/")

    def _begun(self) -> list[int]:
        return sorted(
            map(int, storage.list_partition_values(self._spark, self.root, "version"))
        )

    def has(self, version: int) -> bool:
        return is_committed(self._spark, self.path(version))

    def numbers(self) -> list[int]:
        return list(filter(self.has, self._begun()))

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def newest_first(self, below: int | None = None) -> Iterator[str]:
        """Return committed version folders, newest first, optionally only those before `below`."""
        versions = (v for v in reversed(self._begun()) if below is None or v < below)
        return map(self.path, filter(self.has, versions))

    def current(self, below: int | None = None) -> str | None:
        return next(self.newest_first(below), None)

    def read(self, schema: StructType | str, below: int | None = None) -> DataFrame:
        """Read the current version as Parquet, or return an empty DataFrame if there is none."""
        folder = self.current(below)
        reader = self._spark.read.schema(schema)
        return reader.parquet(folder) if folder else reader.parquet().limit(0)

    def publish(
        self,
        writer: DataFrameWriter,
        version: int | None = None,
        subfolders: Iterable[str] = (),
    ) -> str:
        """Write the next version, or the given one. `subfolders` are created even if empty."""
        folder = self.path(
            max(self._begun(), default=-1) + 1 if version is None else version
        )
        with staged(self._spark, folder) as staging_dir:
            writer.save(staging_dir)
            for name in subfolders:
                storage.make_folder(self._spark, f"{staging_dir}/{name}")
        return self._published(folder)

    def publish_file(self, name: str, content: bytes, version: int) -> str:
        """Write a version consisting of a single small file."""
        with staged(self._spark, self.path(version)) as staging_dir:
            storage.write_file(self._spark, f"{staging_dir}/{name}", content)
        return self._published(self.path(version))

    def store(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish `df` as a Parquet version and read it back."""
        folder = self.publish(df.write.format("parquet"), version)
        return self._spark.read.schema(df.schema).parquet(folder)

    def _published(self, folder: str) -> str:
        if self._retire_after is not None:
            now = time.monotonic()
            self._written.append((folder, now))
            while (
                len(self._written) > 2
                and now - self._written[1][1] >= self._retire_after
            ):
                storage.remove(self._spark, self._written.pop(0)[0])
        return folder


class PartitionedTable:
    """A Parquet table partitioned by `columns`, such as a date, that supports partition overwrites.

    Each overwrite is one version holding only the affected partitions, and a partition is read from
    the latest version that contains it. Readers therefore switch to the new partitions atomically.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, *columns: str):
        self._spark = spark
        self._versions = VersionStore(spark, root)
        self._schema = schema
        self._columns = columns
        self.root = self._versions.root

    def _partitions_in(self, version_dir: str) -> list[str]:
        paths = [""]
        for column in self._columns:
            paths = [
                f"{path}/{column}={value}"
                for path in paths
                for value in storage.list_partition_values(
                    self._spark, version_dir + path, column
                )
            ]
        return [path.removeprefix("/") for path in paths]

    def partitions(self) -> dict[str, str]:
        """Map each partition, such as `day=2024-03-10`, to the folder that it is read from."""
        paths = map(self._versions.path, self._versions.numbers())
        return {
            name: f"{path}/{name}"
            for path in paths
            for name in self._partitions_in(path)
        }

    def replace(self, df: DataFrame, partitions: Iterable[str] | None = None) -> None:
        """Overwrite the given partitions, or by default the whole table, with `df`.

        Each task writes one file per table partition that it has rows for.
        """
        overwritten = self.partitions() if partitions is None else partitions
        writer = df.write.format("parquet").partitionBy(*self._columns)
        self._versions.publish(writer, subfolders=overwritten)

    def read(self) -> DataFrame:
        folders = self.partitions().values()
        reader = self._spark.read.schema(self._schema)
        if folders:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*folders).select(*StructType.fromDDL(self._schema).names)
