"""Forecast the number of available bikes at each station one hour ahead.

The model predicts the change from the current count. It learns how much of a station's typical
change at this hour to expect, and how quickly an unusual count reverts to the mean.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile_approx, when

from spokewise.models.next_hour import (
    DEFAULT_TRAINING_END,
    NextHourModel,
    build_examples,
    compute_hourly_counts,
    build_inference_examples,
)
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.versions import VersionStore
from spokewise.sources.tables import read_readings

logger = logging.getLogger(__name__)

FEATURES = {
    "to_usual": "usual_bikes - previous_bikes",
    "to_usual_before": "usual_before - previous_bikes",
    "to_mean": "mean_bikes - previous_bikes",
}

# A count is an outlier above this multiple of both the station median and the global 90th percentile.
FAULT_FACTOR = 20.0

_LEVELS_SCHEMA = "station_id string, median_bikes int"


@dataclass(frozen=True)
class FaultFilter:
    """Replaces outlier counts such as 9999, which would dominate a fit, with the station median.

    The threshold is learned from the data, so real depots of any size keep their counts. No rows
    are dropped, and the same filter is applied before training and inference.
    """

    levels: DataFrame
    high_bikes: int
    factor: float

    @classmethod
    def train(
        cls, hourly_counts: DataFrame, folder: str, factor: float
    ) -> "FaultFilter":
        median = percentile_approx("bikes", 0.5).alias("median_bikes")
        hourly_counts.groupBy("station_id").agg(median).write.parquet(
            f"{folder}/levels"
        )
        p90 = coalesce(percentile_approx("bikes", 0.9), lit(2**31 - 1)).alias(
            "high_bikes"
        )
        hourly_counts.agg(p90, lit(float(factor)).alias("factor")).write.parquet(
            f"{folder}/fence"
        )
        return cls.load(hourly_counts.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FaultFilter":
        medians = spark.read.schema(_LEVELS_SCHEMA).parquet(f"{folder}/levels")
        return cls(medians, *spark.read.parquet(f"{folder}/fence").first())

    def apply(self, rows: DataFrame, count: str) -> DataFrame:
        p90 = lit(self.high_bikes)
        threshold = greatest("median_bikes", p90, lit(1)) * self.factor
        replacement = coalesce("median_bikes", p90)
        cleaned = when(col(count) > threshold, replacement).otherwise(col(count))
        with_medians = rows.join(self.levels, "station_id", "left")
        return with_medians.withColumn(count, cleaned).select(*rows.columns)


class Forecaster(NamedTuple):
    faults: FaultFilter
    change: NextHourModel


def train(
    hourly_counts: DataFrame, folder: str, fault_factor: float = FAULT_FACTOR
) -> Forecaster:
    fault_filter = FaultFilter.train(hourly_counts, folder, fault_factor)
    cleaned = fault_filter.apply(hourly_counts, "bikes")
    label = "actual_bikes - previous_bikes"
    regression = LinearRegression(solver="normal", regParam=0.01)
    return Forecaster(
        fault_filter, NextHourModel.train(cleaned, folder, FEATURES, label, regression)
    )


def load(spark: SparkSession, folder: str) -> Forecaster:
    return Forecaster(
        FaultFilter.load(spark, folder), NextHourModel.load(spark, folder, FEATURES)
    )


def forecast(model: Forecaster, cases: DataFrame) -> DataFrame:
    """Add `predicted_bikes` to each example."""
    with_reported = cases.withColumn("reported", col("previous_bikes"))
    cleaned = model.faults.apply(with_reported, "previous_bikes")
    return model.change.with_score(cleaned).selectExpr(
        "station_id",
        "hour_start",
        "reported AS previous_bikes",
        "actual_bikes",
        "greatest(previous_bikes + score, 0d) AS predicted_bikes",
    )


def learn(readings: DataFrame, folder: str) -> None:
    train(materialize(compute_hourly_counts(readings)), folder)


def apply(readings: DataFrame, folder: str) -> DataFrame:
    """Forecast the next hour's bike count for each station."""
    return forecast(
        load(readings.sparkSession, folder), build_inference_examples(readings)
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecasts and of a naive no-change baseline."""
    return forecasts.selectExpr(
        "count(actual_bikes) AS cases",
        "sqrt(avg(pow(predicted_bikes - actual_bikes, 2))) AS model_rmse",
        "sqrt(avg(pow(previous_bikes - actual_bikes, 2))) AS unchanged_rmse",
    )


def availability_forecast(
    spark: SparkSession, data_dir: str, training_end: int = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train on the hours before `training_end` and forecast later hours with known outcomes."""
    work_dir = create_work_dir(spark, "forecast")
    hourly_counts = materialize(compute_hourly_counts(read_readings(spark, data_dir)))
    model = train(hourly_counts.filter(col("hour") < training_end), f"{work_dir}/model")

    holdout = build_examples(hourly_counts).filter(
        f"hour_start >= {training_end} AND actual_bikes IS NOT NULL"
    )
    forecasts = VersionStore(spark, f"{work_dir}/forecasts").store(
        forecast(model, holdout)
    )
    metrics = VersionStore(spark, f"{work_dir}/errors").store(
        evaluate_forecasts(forecasts)
    )
    logger.info("forecast model in %s: %s", work_dir, metrics.first().asDict())
    return forecasts
