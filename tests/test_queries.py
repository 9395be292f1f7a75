"""Tests for every built-in query against sample, edge-case and empty tables."""

import math

import pytest

from spokewise import queries
from tests import brute_force, properties
from tests.compare import assert_same_rows, connect_duckdb
from tests.statements import STATEMENTS

DATA_SETS = ("sample", "odd", "empty")


@pytest.fixture
def result(query_runs, name, data):
    return query_runs[name, data].result()


@pytest.fixture
def db(folders, data, result):
    """Yield a DuckDB connection to the input tables, with the query output registered as `result`."""
    with connect_duckdb(folders[data]) as connection:
        yield connection.register("result", result)


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, result, db):
    assert_same_rows(result, db.sql(STATEMENTS[name]).to_arrow_table())


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", sorted(set(queries.__all__) - set(STATEMENTS)))
def test_query_without_reference_sql_satisfies_properties(name, db):
    getattr(properties, name)(db)


@pytest.mark.parametrize(("name", "data"), [("availability_forecast", "sample")])
def test_forecast_beats_persistence_baseline_on_holdout_day(db):
    mse_ratio_sql = "avg((predicted_bikes - actual_bikes) ^ 2) / avg((previous_bikes - actual_bikes) ^ 2)"
    assert db.sql(f"SELECT sqrt({mse_ratio_sql}) FROM result").fetchall()[0][0] <= 0.9


@pytest.mark.parametrize(("name", "data"), [("stockout_risk", "sample")])
def test_stockout_risk_has_high_holdout_auc_and_beats_constant_baseline(db):
    auc_sql = """SELECT avg((sign(emptied.risk - stocked.risk) + 1) / 2)
              FROM result AS emptied, result AS stocked
              WHERE emptied.ran_empty AND NOT stocked.ran_empty"""
    assert db.sql(auc_sql).fetchall()[0][0] >= 0.85
    brier_sql = (
        "SELECT avg((risk - ran_empty::INT) ^ 2), var_pop(ran_empty::INT) FROM result"
    )
    model_brier, baseline_brier = db.sql(brier_sql).fetchall()[0]
    assert model_brier < baseline_brier


@pytest.mark.parametrize(("name", "data"), [("station_usage_clusters", "sample")])
def test_four_clusters_explain_most_usage_profile_variance(db):
    profiles = list(properties.usage_profiles(db).values())
    global_centroid = brute_force.mean(profiles)
    total_sum_of_squares = sum(
        math.dist(profile, global_centroid) ** 2 for profile in profiles
    )
    assert (
        db.sql("SELECT sum(distance ^ 2) FROM result").fetchall()[0][0]
        <= 0.4 * total_sum_of_squares
    )
