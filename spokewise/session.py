"""Spark session setup, configuration and shared working directories."""

import io
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib.util import find_spec
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokewise import storage

# These take effect only when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, these two let generated code be compiled once and reused by later batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# These apply unless the cluster or the caller has set them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    DUPLICATE_JSON_KEYS: "true",
    # Messages can reach 200 KB, so Spark's default batch sizes could use a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
}

_SHIP_LOCK = Lock()
_SHIPPED_TO = WeakSet()


def build_session(
    app_name: str = "spokewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the CLI. The jobs themselves can run in any session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_settings(spark, SESSION_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty directory under the shared directory."""
    return storage.make_folder(spark, f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared working directory that is deleted when the application exits."""
    scratch_dir = create_work_dir(spark, "scratch")
    fs, hadoop_path = storage.resolve(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table in the shared directory and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage, and allows column
    pruning for each reader. It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _tasks_can_import(spark: SparkSession, package: str) -> bool:
    def check_import(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec(package) is not None]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_import, "found boolean")
        .collect()[0]
        .found
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors if they cannot already import it."""
    package = Path(__file__).parent
    with _SHIP_LOCK:
        if spark.sparkContext not in _SHIPPED_TO and not _tasks_can_import(
            spark, package.name
        ):
            buffer = io.BytesIO()
            with ZipFile(buffer, "w") as archive:
                for module in sorted(package.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            path = f"{create_scratch_dir(spark)}/{package.name}-modules.zip"
            spark.sparkContext.addPyFile(
                storage.write_file(spark, path, buffer.getvalue())
            )
        _SHIPPED_TO.add(spark.sparkContext)
