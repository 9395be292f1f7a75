"""Tests that work is distributed across tasks even when all rows share one key.

The filters here keep every row. They only stop Spark from optimizing away the step under test.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from spokewise.functions.clock import floor_to
from spokewise.operators import transfers
from spokewise.operators.time_joins import as_of_join, interval_join
from spokewise.operators.timeline import (
    TimelineSpec,
    aggregate_runs,
    with_neighbours,
    with_preceding,
)
from spokewise.sources.brokers import ROUTED_MESSAGE_SCHEMA, FolderBroker
from spokewise.streaming.enrichment import interval_join_outer_stream
from spokewise.streaming.intake import take_in
from tests.runs import JobHarness
from tests.samples import (
    Producer,
    add_parquet_file,
    information_entry,
    information_message,
    records,
    status_entry,
    status_message,
)

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with size thresholds lowered so kilobytes behave like gigabytes on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


def make_events(session, time_expr: str, num_rows: int = NUM_ROWS):
    ids_df = session.range(num_rows, numPartitions=8)
    return ids_df.selectExpr(
        "string(id DIV 1000000) AS key", f"{time_expr} AS time", "id AS value"
    )


def max_partition_share(df) -> float:
    partition_counts = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) >= NUM_ROWS
    return max(partition_counts) / sum(partition_counts)


def test_timeline_operators_distribute_hot_key(small_tasks):
    events_df = make_events(small_tasks, "id")
    timeline = TimelineSpec(["key"], ["time"], floor_to("time", 600))
    for result_df in (
        with_neighbours(events_df, timeline, ["value"]).filter(
            "coalesce(next.value, 1) > 0"
        ),
        with_preceding(events_df, timeline, "total", F.sum, col("value")).filter(
            "NOT total <=> -1"
        ),
        aggregate_runs(events_df, timeline, ["value"]),
    ):
        assert max_partition_share(result_df) < 0.25


def test_interval_join_distributes_hot_key_by_time(small_tasks):
    right_df = make_events(small_tasks, "60 * id", 1_000).selectExpr(
        "key", "time AS since"
    )
    joined_df = interval_join(
        make_events(small_tasks, "id"), right_df, "key", "time", "since", 90
    )
    assert max_partition_share(joined_df) < 0.25


def test_interval_and_as_of_joins_distribute_hot_timestamp(small_tasks):
    skewed_df = make_events(small_tasks, "id DIV 1000000")
    right_df = make_events(small_tasks, "60 * id", 1_000)
    interval_starts_df = right_df.selectExpr("key", "time AS since")
    for result_df in (
        interval_join(skewed_df, interval_starts_df, "key", "time", "since", 90).filter(
            "value >= since"
        ),
        as_of_join(skewed_df, right_df, "key", "time").filter(
            "value >= coalesce(partner.value, 0)"
        ),
    ):
        assert max_partition_share(result_df) <= 0.25


def test_streaming_outer_join_distributes_hot_timestamp_by_default(
    small_tasks, tmp_path
):
    status_producer = Producer(tmp_path / "status_messages.parquet")
    for _ in range(16):
        status_producer.send(*[status_message(10, *[status_entry()] * 100)] * 10)
    Producer(tmp_path / "info_messages.parquet").send(
        information_message(0, information_entry())
    )
    joined_df = interval_join_outer_stream(small_tasks, str(tmp_path))
    rows_per_task = [
        row[1] for row in joined_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 16_000 and max(rows_per_task) <= 4_000


def test_single_broker_file_is_parsed_on_all_cores(small_tasks, tmp_path):
    status_records = records(
        status_message(second, status_entry()) for second in range(40)
    )
    add_parquet_file(
        tmp_path / "broker",
        ROUTED_MESSAGE_SCHEMA,
        [{**record, "topic": "status"} for record in status_records],
    )
    topic = FolderBroker(small_tasks, f"{tmp_path}/broker").topic("status")
    rows_per_task = []

    def record_partition_counts(parsed_df, batch_id):
        rows_per_task.extend(
            row[1] for row in parsed_df.groupBy(spark_partition_id()).count().collect()
        )

    JobHarness(small_tasks, tmp_path)(
        take_in,
        "counts",
        {"status": topic},
        f"{tmp_path}/rejects",
        record_partition_counts,
    )
    assert (
        sum(rows_per_task) == 40
        and len(rows_per_task) == small_tasks.sparkContext.defaultParallelism
    )


def test_transfers_distribute_queue_with_common_id_prefix(small_tasks, monkeypatch):
    partition_shares = []

    def with_preceding_spy(df, *args):
        cumulative_df = with_preceding(df, *args)
        if df.sparkSession is small_tasks:
            partition_shares.append(
                max_partition_share(cumulative_df.filter("NOT start <=> -1"))
            )
        return cumulative_df

    monkeypatch.setattr(transfers, "with_preceding", with_preceding_spy)
    members_df = small_tasks.range(NUM_ROWS, numPartitions=8).selectExpr(
        "'city' AS network",
        "format_string('station-%05d', id) AS member",
        "1L AS amount",
        "id % 2 = 0 AS gives",
        "id % 2 AS queue",
    )
    links_df = small_tasks.createDataFrame(
        [("city", 0, 1, 50, "station-00000", "station-00001")],
        "network string, giving long, taking long, cost long, giver string, taker string",
    )
    assert (
        transfers.find_uncontested_transfers(members_df, links_df, ["network"]).count()
        == NUM_ROWS // 2
    )
    # If a queue were not split, a single task would hold half of all rows.
    assert max(partition_shares) < 0.4
