"""Tests for the file layout of replay batches written by `DeliveryReplay`."""

from pathlib import Path

from spokewise.functions.clock import DAY
from spokewise.sources.deliveries import DeliveryReplay


def count_files_per_day(spark, num_days: int) -> list[int]:
    """Replay three input partitions, each with two rows per day, and return daily file counts."""
    ids_df = spark.newSession().range(6 * num_days, numPartitions=3)
    input_df = ids_df.selectExpr(
        "id", f"timestamp_seconds(id % {num_days} * {DAY}) AS received_at"
    )
    replay = DeliveryReplay(input_df, DAY)
    batch_dirs = [Path(replay.inbox, f"start={start}") for start in replay]
    replayed_rows = spark.read.parquet(replay.inbox).select("id", "start").collect()
    assert sorted(replayed_rows) == [
        (row_id, row_id % num_days * DAY) for row_id in range(6 * num_days)
    ]
    return [len(list(batch_dir.glob("*.parquet"))) for batch_dir in batch_dirs]


def test_replay_with_few_batches_writes_without_shuffle(spark):
    assert count_files_per_day(spark, 7) == [3] * 7


def test_replay_with_many_batches_writes_one_file_per_batch(spark):
    assert count_files_per_day(spark, 40) == [1] * 40
