"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest

from spokewise import queries


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(query) -> str:
        query(spark, folders["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        queries.union_city_feeds,
        queries.interval_join_batch,
        queries.enrichment_coverage,
        queries.snapshot_diff,
        queries.busiest_stations,
        queries.nearest_station_with_bikes,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", " ".join(operators(plan))
    )
    assert "SinglePartition" not in plan


def test_latest_per_window_partially_aggregates_before_single_shuffle(plan_of):
    plan_operators = operators(plan_of(queries.latest_per_window))
    assert plan_operators.count("Exchange") == 1
    assert plan_operators[plan_operators.index("Exchange") - 1].endswith("Aggregate")


def test_lookup_predicate_is_pushed_down(plan_of):
    assert "EqualTo(station_id,41)" in plan_of(queries.station_history_lookup)


def test_report_prunes_unused_columns(plan_of):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(queries.approx_active_stations)
    )
    assert read_schemas == ["struct<last_updated:bigint,station_id:string>"]


def test_interval_join_avoids_broadcast_and_partitions_by_station_and_time_bucket(
    plan_of,
):
    plan = plan_of(queries.interval_join_batch)
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(station_id#\d+, _slot", plan)
