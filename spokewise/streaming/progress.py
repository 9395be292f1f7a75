"""Metrics collection from streaming query lifecycle events."""

import math
from collections.abc import Mapping
from itertools import count
from queue import SimpleQueue
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQueryListener

from spokewise.sinks import metrics
from spokewise.sinks.metrics import Measurement

STATE_ROWS = "numberOfStateRows"
DROPPED_BY_WATERMARK = "numRowsDroppedByWatermark"
LATE_ROWS = "numberOfLateRows"


def observe_metric(df: DataFrame, metric: str, aggregate: Column) -> DataFrame:
    """Record an aggregate over each batch of `df` as a metric, without an extra pass."""
    return df.observe(metric, aggregate.alias("value"))


def extract_progress_metrics(progress) -> dict[str, float]:
    """Return the metrics of a completed batch, omitting rates that Spark could not compute."""
    values = {
        metrics.RUNNING: 1,
        metrics.INPUT_ROWS: progress.numInputRows,
        metrics.INPUT_RATE: progress.inputRowsPerSecond,
        metrics.PROCESSED_RATE: progress.processedRowsPerSecond,
        **{metric: row[0] for metric, row in progress.observedMetrics.items()},
    }
    if operators := progress.stateOperators:
        values[STATE_ROWS] = sum(state.numRowsTotal for state in operators)
        values[DROPPED_BY_WATERMARK] = sum(
            state.numRowsDroppedByWatermark for state in operators
        )
    return {
        metric: float(value)
        for metric, value in values.items()
        if value is not None and math.isfinite(value)
    }


class ProgressRecorder(StreamingQueryListener):
    """Collects metrics for the streaming queries registered with `expect`.

    Measurements are only queued, since writing from a callback would block Spark's listener bus.
    """

    def __init__(self, job_flow_id: str):
        self._job_flow_id = job_flow_id
        self._apps: dict[str, str] = {}
        self._ended: dict[str, Event] = {}
        self._queries_by_run: dict[object, str] = {}
        self._event_ids = count(1)
        self._pending: SimpleQueue[Measurement] = SimpleQueue()

    def expect(self, query_name: str, app_name: str) -> None:
        self._apps[query_name] = app_name
        self._ended[query_name] = Event()

    def await_end(self, query_name: str, timeout: float) -> None:
        """Wait for a stopped query's termination event; on timeout, record the termination anyway."""
        if not self._ended[query_name].wait(timeout):
            self._end(query_name)

    def take(self) -> list[Measurement]:
        return [self._pending.get() for _ in range(self._pending.qsize())]

    def onQueryStarted(self, event) -> None:
        if event.name in self._apps:
            self._queries_by_run[event.runId] = event.name
            self._add(event.name, {metrics.RUNNING: 1.0})

    def onQueryProgress(self, event) -> None:
        if event.progress.name in self._apps:
            self._add(event.progress.name, extract_progress_metrics(event.progress))

    def onQueryIdle(self, event) -> None:
        """Emit a heartbeat so that an idle query does not trigger a missing-data alarm."""
        if event.runId in self._queries_by_run:
            self._add(self._queries_by_run[event.runId], {metrics.RUNNING: 1.0})

    def onQueryTerminated(self, event) -> None:
        if event.runId in self._queries_by_run:
            self._end(self._queries_by_run.pop(event.runId))

    def _end(self, query_name: str) -> None:
        self._add(query_name, {metrics.RUNNING: 0.0})
        self._ended[query_name].set()

    def _add(self, query_name: str, values: Mapping[str, float]) -> None:
        self.add(self._apps[query_name], values)

    def add(self, app_name: str, values: Mapping[str, float]) -> None:
        event_id = next(self._event_ids)
        dimensions = {"ApplicationName": app_name, "JobFlowId": self._job_flow_id}
        for metric, value in values.items():
            self._pending.put(Measurement(metric, float(value), dimensions, event_id))
