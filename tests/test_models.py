"""Tests for the models, using synthetic histories with known patterns."""

import math
from random import Random

import pytest

from spokewise.functions.clock import DAY, HOUR
from spokewise.models import faults, forecast, stockout, usage
from spokewise.models.next_hour import build_examples, compute_hourly_counts
from spokewise.sinks.versions import VersionStore
from tests.compare import sorted_rows
from tests.samples import T0, at, make_df, reading, readings


def commuter_history(num_stations: int, num_days: int, step: int = HOUR) -> list[dict]:
    """Generate readings up to T0 + 1 day for 20-dock stations that peak daily at one of four times."""
    rng, history = Random(1), []
    for station_idx in range(num_stations):
        for second in range(-(num_days - 1) * DAY, DAY, step):
            daily_cycle = math.sin(2 * math.pi * (second / DAY + station_idx / 4))
            bikes = min(max(round(8 + 10 * daily_cycle + rng.gauss(0, 1)), 0), 20)
            row = reading(
                len(history),
                str(station_idx),
                second,
                bikes,
                docks_available=20 - bikes,
            )
            history.append(row | {"received_at": at(T0 + second + 2)})
    return history


@pytest.mark.parametrize(
    ("kind", "predict"), [(forecast, forecast.forecast), (stockout, stockout.risks)]
)
def test_saved_model_predicts_without_future_leakage(spark, tmp_path, kind, predict):
    history = [*commuter_history(8, 5), reading(-1, "unseen", 11 * HOUR)]
    trained_model = kind.train(
        compute_hourly_counts(readings(history)).filter(f"hour < {T0}"), str(tmp_path)
    )

    def predict_until_noon(model, rows):
        predictions_df = predict(
            model, build_examples(compute_hourly_counts(readings(rows)))
        )
        morning_df = predictions_df.filter(
            f"hour_start BETWEEN {T0} AND {T0 + 12 * HOUR}"
        )
        return sorted_rows(
            morning_df, "station_id", "hour_start", predictions_df.columns[-1]
        )

    expected = predict_until_noon(trained_model, history)
    past_rows = [row for row in history if row["last_updated"] < T0 + 12 * HOUR]
    assert predict_until_noon(kind.load(spark, str(tmp_path)), past_rows) == expected
    assert expected[-1][0] == "unseen" and len({value for *_, value in expected}) > 20


def test_outlier_count_does_not_distort_forecast(tmp_path):
    history = [*commuter_history(4, 3), reading(-1, "0", 59, bikes=9_999)]
    history.append(reading(-2, "0", last_updated=2**63 - 1))
    hourly_df = compute_hourly_counts(readings(history))
    model = forecast.train(hourly_df.filter(f"hour < {T0}"), str(tmp_path))
    assert max(
        sorted_rows(
            forecast.forecast(model, build_examples(hourly_df)), "predicted_bikes"
        )
    ) < (25,)


def test_forecast_stays_accurate_for_very_large_stations(tmp_path):
    history = commuter_history(4, 5)
    for row in history:
        row["bikes_available"] *= 500
    hourly_df = compute_hourly_counts(readings(history))
    model = forecast.train(hourly_df.filter(f"hour < {T0}"), str(tmp_path))
    metrics_df = forecast.evaluate_forecasts(
        forecast.forecast(
            model, build_examples(hourly_df).filter(f"hour_start >= {T0}")
        )
    )
    assert metrics_df.selectExpr("model_rmse / unchanged_rmse").first()[0] < 0.7


def test_stockout_auc_distinguishes_nearly_equal_scores():
    scored_df = make_df("risk double, ran_empty boolean", [(2e-9, True), (1e-9, False)])
    assert stockout.evaluate_predictions(scored_df).first().area_under_roc == 1


def test_flickering_sensor_is_flagged_in_band_without_baseline():
    baselines = faults.fit_baselines(
        faults.compute_daily_signals(readings(commuter_history(8, 1, 3 * HOUR)))
    )
    flickering_rows = [
        reading(n, "x", n, n % 2 * 30, docks_available=30 - n % 2 * 30)
        for n in range(200)
    ]
    scores_df = faults.compute_fault_scores(
        faults.compute_daily_signals(readings(flickering_rows)), baselines
    )
    assert sorted_rows(scores_df, "suspect", "main_signal") == [(True, "flicker")]


def test_stockout_auc_gives_ties_half_credit():
    scored_rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    (metrics,) = sorted_rows(
        stockout.evaluate_predictions(
            make_df("risk double, ran_empty boolean", scored_rows)
        )
    )
    assert metrics == pytest.approx((4, 0.875, 0.13, 0.25))


def test_finds_four_usage_clusters_and_assigns_new_stations(spark, tmp_path):
    profiles_df = usage.build_usage_profiles(readings(commuter_history(24, 2)))
    model_store = VersionStore(spark, str(tmp_path))
    fitted_df = usage.fit_clusters(
        profiles_df.filter("int(station_id) < 16"), model_store
    )
    assignments = sorted_rows(
        usage.assign_clusters(profiles_df, model_store), "station_id", "cluster"
    )
    assert set(sorted_rows(fitted_df, "station_id", "cluster")) <= set(assignments)
    phase_clusters = {
        (int(station_id) % 4, cluster) for station_id, cluster in assignments
    }
    assert (
        len(phase_clusters)
        == len(dict(phase_clusters))
        == len({cluster for _, cluster in phase_clusters})
        == 4
    )


def test_flags_only_injected_sensor_faults():
    history = commuter_history(40, 1, step=1_200)
    for idx, row in enumerate(list(history)):
        if row["station_id"] == "0":
            row.update(bikes_available=7, docks_available=13)
        elif row["station_id"] == "1":
            row.update(bikes_available=idx % 2 * 12, docks_available=20 - idx % 2 * 12)
        elif row["station_id"] == "2":
            row["docks_available"] += idx % 3 * 5
        elif row["station_id"] == "3":
            history.append(row | {"reading_id": -idx, "bikes_available": 21})
        elif row["station_id"] == "4":
            row["last_updated"] += 600
    received_at = at(T0 + DAY)
    history += [
        reading(n, "seldom seen", n * 11 * HOUR, received_at=received_at)
        for n in range(3)
    ]
    history += [
        reading(n, "empty all day", n * HOUR, 0, received_at=received_at)
        for n in range(24)
    ]
    signals_df = faults.compute_daily_signals(readings(history))
    scores_df = faults.compute_fault_scores(
        signals_df, faults.fit_baselines(signals_df)
    )
    assert sorted_rows(scores_df.filter("suspect"), "station_id", "main_signal") == [
        ("0", "stuck_hours"),
        ("1", "flicker"),
        ("2", "capacity_drift"),
        ("3", "conflict_share"),
        ("4", "clock_error_share"),
    ]
