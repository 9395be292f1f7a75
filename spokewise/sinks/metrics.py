"""The metrics table shared by all jobs, with a schema that monitoring services can ingest."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise import schemas, storage
from spokewise.sinks.appends import append_missing

# Namespaces, metric names and the fallback ID that existing dashboards and alarms depend on.
STREAM_NAMESPACE = "AWS/ElasticMapReduce"
PROBE_NAMESPACE = "stationMart-monitoring"
POLLER_NAMESPACE = "ingester-monitoring"
RUNNING = "is_app_running"
INPUT_ROWS = "numberOfInputRows"
INPUT_RATE = "inputRowsPerSecond"
PROCESSED_RATE = "processedRowsPerSecond"
RECORDS_WRITTEN = "task.recordsWritten"
UNKNOWN_JOB_FLOW = "couldn't parse jobFlowId"


@dataclass(frozen=True)
class Measurement:
    """A single metric data point reported by a running job."""

    metric: str
    value: float
    dimensions: Mapping[str, str]
    event_id: int = 0
    namespace: str = STREAM_NAMESPACE
    unit: str = "Count"
    event_time: datetime = field(default_factory=lambda: datetime.now(UTC))


class MetricsTable:
    """A Parquet table with one partition per writer, so that jobs can append concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._writer = f"run-{uuid4().hex}"
        self._schema = StructType.fromDDL(schemas.METRIC_SCHEMA)

    def append(self, df: DataFrame) -> None:
        folder = f"{self._root}/writer={self._writer}"
        df.select(*self._schema.names).write.parquet(folder, mode="append")

    def append_missing(self, df: DataFrame, writer: str) -> None:
        """Append the metrics of events that `writer` has not reported before."""
        df = df.select(*self._schema.names)
        append_missing(df, f"{self._root}/writer={writer}", ["event_id", "metric"])

    def record(self, measurements: Sequence[Measurement]) -> None:
        if measurements:
            rows = [asdict(measurement) for measurement in measurements]
            table = pa.Table.from_pylist(rows, to_arrow_schema(self._schema))
            self.append(self._spark.createDataFrame(table, self._schema).coalesce(1))

    def read(self) -> DataFrame:
        folder = storage.make_folder(self._spark, self._root)
        return (
            self._spark.read.schema(self._schema)
            .parquet(folder)
            .select(*self._schema.names)
        )
