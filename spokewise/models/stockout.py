"""Predict the probability that a station with bikes runs out within the next hour."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor

from spokewise.models.next_hour import (
    DEFAULT_TRAINING_END,
    NextHourModel,
    build_examples,
    compute_hourly_counts,
    build_inference_examples,
)
from spokewise.operators.timeline import TimelineSpec, with_preceding
from spokewise.session import materialize, create_work_dir
from spokewise.sinks.versions import VersionStore
from spokewise.sources.tables import read_readings

logger = logging.getLogger(__name__)

# Counts are log-transformed: one extra bike matters much more at two bikes than at twenty.
FEATURES = {
    "stock": "ln(previous_bikes)",
    "usual_stock": "log1p(usual_bikes)",
    "usual_stock_before": "log1p(usual_before)",
    "mean_stock": "log1p(mean_bikes)",
    "empty_at_this_hour": "usually_empty",
    "empty_at_all": "sqrt(empty_rate)",
    "just_empty": "int(was_empty)",
}

# Number of risk ranges that can be sorted in parallel. The ranking is still exact.
RANKING_CHUNKS = 10_000


def train(hourly_counts: DataFrame, folder: str) -> NextHourModel:
    label = "if(previous_bikes > 0, ran_empty, NULL)"
    regression = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4)
    return NextHourModel.train(hourly_counts, folder, FEATURES, label, regression)


def load(spark: SparkSession, folder: str) -> NextHourModel:
    return NextHourModel.load(spark, folder, FEATURES)


def risks(model: NextHourModel, cases: DataFrame) -> DataFrame:
    """Predict the stock-out probability, `risk`, for each example whose station still has bikes."""
    return model.with_score(cases.filter("previous_bikes > 0")).selectExpr(
        "station_id",
        "hour_start",
        "previous_bikes",
        "ran_empty",
        "1 / (1 + exp(-score)) AS risk",
    )


def learn(readings: DataFrame, folder: str) -> None:
    train(materialize(compute_hourly_counts(readings)), folder)


def apply(readings: DataFrame, folder: str) -> DataFrame:
    """Predict the next hour's stock-out risk for each station that still has bikes."""
    return risks(
        load(readings.sparkSession, folder), build_inference_examples(readings)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, and the MSE of the model and of the best constant baseline."""
    by_risk = predictions.groupBy("risk").agg(
        count_if("ran_empty").alias("empty"),
        expr("count_if(NOT ran_empty) AS stocked"),
        expr("sum(pow(risk - int(ran_empty), 2)) AS squared_error"),
    )
    ranking_spec = TimelineSpec([], ["risk"], floor(col("risk") * RANKING_CHUNKS))
    ranked = with_preceding(by_risk, ranking_spec, "below", F.sum, col("stocked"))
    pair_count = "double(sum(empty)) * sum(stocked)"
    example_count = "sum(empty + stocked)"
    return ranked.withColumn(
        "outranked", expr("coalesce(below, 0) + stocked / 2")
    ).selectExpr(
        f"{example_count} AS cases",
        f"try_divide(sum(empty * outranked), {pair_count}) AS area_under_roc",
        f"try_divide(sum(squared_error), {example_count}) AS model_mse",
        f"try_divide({pair_count}, pow({example_count}, 2)) AS constant_mse",
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, training_end: int = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train on the hours before `training_end` and score later hours with known outcomes."""
    work_dir = create_work_dir(spark, "stockout")
    hourly_counts = materialize(compute_hourly_counts(read_readings(spark, data_dir)))
    model = train(hourly_counts.filter(col("hour") < training_end), f"{work_dir}/model")

    holdout = build_examples(hourly_counts).filter(
        f"hour_start >= {training_end} AND ran_empty IS NOT NULL"
    )
    predictions = VersionStore(spark, f"{work_dir}/risks").store(risks(model, holdout))
    metrics = VersionStore(spark, f"{work_dir}/quality").store(
        evaluate_predictions(predictions)
    )
    logger.info("stock-out model in %s: %s", work_dir, metrics.first().asDict())
    return predictions
