"""Test harness for restarting a streaming job from the same checkpoint location."""

from pathlib import Path

from spokewise.sinks.metrics import MetricsTable
from spokewise.streaming.runner import StreamRunner
from tests.compare import sorted_rows


class JobHarness:
    """Start a job on each call and process all available input, in backlog or `live` mode."""

    def __init__(self, spark, base_dir: Path, live: bool = False):
        self._spark = spark
        self._restart = f"{base_dir}/restart"
        self._interval = "50 milliseconds" if live else None
        self.metrics = MetricsTable(spark, f"{self._restart}/metrics")

    def __call__(self, job, *args, **options):
        with StreamRunner(
            self._spark, self._restart, None, "j-1", self._interval
        ) as runner:
            result = job(runner, *args, **options)
            if runner.is_live:
                runner.catch_up()
                runner.stop()
        return result

    def recorded(self, metric: str) -> list[float]:
        metric_df = self.metrics.read().filter(f"metric = '{metric}'")
        return [
            value
            for *_, value in sorted_rows(metric_df, "event_time", "event_id", "value")
        ]
