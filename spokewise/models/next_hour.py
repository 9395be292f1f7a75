"""Hourly examples, station profiles and linear scoring shared by the forecast and stock-out models.

An example is a station and an hour whose previous hour has a bike count. Its features are that count
and the station's profile, so no data from the target hour or later leaks into a prediction.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lead,
    lit,
    map_from_entries,
    struct,
    try_add,
)

from spokewise.functions.clock import HOUR, floor_to, hour_of_day
from spokewise.operators.latest import latest
from spokewise.plans.readings import RECENCY_ORDER, drop_null_keys
from spokewise.session import materialize

# 2024-03-10 00:00 UTC. Earlier history is used for training, the rest for evaluation.
DEFAULT_TRAINING_END = 1_710_028_800

STATION_PROFILE_SCHEMA = (
    "station_id string, mean_bikes double, empty_rate double, "
    "by_hour map<int, struct<days: bigint, bikes: bigint, empty: bigint>>"
)

# Weight of the smoothing prior, in days. Averages based on few days shrink toward the current count.
_PRIOR_DAYS = 0.5


def compute_hourly_counts(readings: DataFrame) -> DataFrame:
    """Return each station's last bike count per hour, and whether it was `empty` at any point."""
    valid = drop_null_keys(readings.filter("bikes_available >= 0")).select(
        floor_to("last_updated", HOUR).alias("hour"),
        "station_id",
        *RECENCY_ORDER,
        col("bikes_available").alias("bikes"),
    )
    return latest(
        valid, ["hour", "station_id"], RECENCY_ORDER, empty=F.min("bikes") == 0
    ).drop(*RECENCY_ORDER)


def build_examples(hourly_counts: DataFrame) -> DataFrame:
    """Build one example for the hour after each hourly count. Unknown outcomes are null.

    A station has at most 24 rows a day here, so each window partition stays small.
    """
    next_row = lead(struct("hour", "bikes", "empty")).over(
        Window.partitionBy("station_id").orderBy("hour")
    )
    hour_start = try_add("hour", lit(HOUR))
    return hourly_counts.withColumns(
        {"next": next_row, "hour_start": hour_start}
    ).selectExpr(
        "station_id",
        "hour_start",
        "bikes AS previous_bikes",
        "empty AS was_empty",
        "if(next.hour = hour_start, next.bikes, NULL) AS actual_bikes",
        "if(next.hour = hour_start, next.empty, NULL) AS ran_empty",
    )


def build_inference_examples(readings: DataFrame) -> DataFrame:
    """Build one example per station for the hour after its latest reading."""
    return build_examples(
        latest(compute_hourly_counts(readings), ["station_id"], ["hour"])
    )


def build_station_profiles(hourly_counts: DataFrame) -> DataFrame:
    """Compute each station's mean bike count and empty rate, plus totals by hour of day."""
    by_hour = hourly_counts.groupBy(
        "station_id", hour_of_day("hour").alias("hour_of_day")
    ).agg(
        count("*").alias("days"),
        F.sum("bikes").alias("bikes"),
        count_if("empty").alias("empty"),
    )
    entry = struct("hour_of_day", struct("days", "bikes", "empty"))
    return by_hour.groupBy("station_id").agg(
        F.expr("sum(bikes) / sum(days) AS mean_bikes"),
        F.expr("sum(empty) / sum(days) AS empty_rate"),
        map_from_entries(collect_list(entry)).alias("by_hour"),
    )


def with_profile_features(
    examples: DataFrame, profiles: DataFrame, leave_out_own: bool = False
) -> DataFrame:
    """Add smoothed averages for the target and previous hour. New stations use their current count.

    Training examples contribute to the profiles. `leave_out_own` subtracts each example's own
    contribution (leave-one-out) to prevent target leakage.
    """

    def hourly_total(hours_back: int, field: str, own_value: Column) -> Column:
        hour = hour_of_day(col("hour_start") - hours_back * HOUR)
        total = coalesce(col("by_hour")[hour][field], lit(0))
        return total - own_value if leave_out_own else total

    def smoothed_mean(
        hours_back: int, field: str, own_value: Column, prior: Column
    ) -> Column:
        days = hourly_total(hours_back, "days", lit(1))
        return (hourly_total(hours_back, field, own_value) + _PRIOR_DAYS * prior) / (
            days + _PRIOR_DAYS
        )

    previous = col("previous_bikes")
    empty_rate = coalesce("empty_rate", lit(0.0))
    return examples.join(profiles, "station_id", "left").select(
        *examples.columns,
        smoothed_mean(0, "bikes", col("actual_bikes"), previous).alias("usual_bikes"),
        smoothed_mean(1, "bikes", previous, previous).alias("usual_before"),
        smoothed_mean(0, "empty", col("ran_empty").cast("int"), empty_rate).alias(
            "usually_empty"
        ),
        coalesce("mean_bikes", previous).alias("mean_bikes"),
        empty_rate.alias("empty_rate"),
    )


@dataclass(frozen=True)
class NextHourModel:
    """A linear model with per-station profiles and feature weights shared by all stations."""

    features: Mapping[str, str]
    habits: DataFrame
    weights: Mapping[str, float]

    @classmethod
    def train(
        cls,
        hourly_counts: DataFrame,
        folder: str,
        features: Mapping[str, str],
        label: str,
        estimator: Estimator,
    ) -> "NextHourModel":
        """Fit on the examples whose `label` is not null, and save the model to a new folder.

        With fewer than two distinct labels, fitting is skipped and every score is 0.
        """
        spark = hourly_counts.sparkSession
        build_station_profiles(hourly_counts).write.parquet(f"{folder}/habits")
        profiles = spark.read.schema(STATION_PROFILE_SCHEMA).parquet(f"{folder}/habits")

        labelled = build_examples(hourly_counts).filter(F.expr(label).isNotNull())
        feature_exprs = (f"double({expr}) AS {name}" for name, expr in features.items())
        examples = materialize(
            with_profile_features(labelled, profiles, leave_out_own=True).selectExpr(
                f"double({label}) AS label", *feature_exprs
            )
        )
        weights = dict.fromkeys((*features, "intercept"), 0.0)
        if examples.selectExpr("min(label) < max(label)").first()[0]:
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            fitted = estimator.fit(assembler.transform(examples))
            weights = dict(
                zip(weights, [*fitted.coefficients.tolist(), fitted.intercept])
            )

        weight_cols = (lit(weight).alias(name) for name, weight in weights.items())
        spark.range(1, numPartitions=1).select(*weight_cols).write.parquet(
            f"{folder}/weights"
        )
        return cls(features, profiles, weights)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Mapping[str, str]
    ) -> "NextHourModel":
        profiles = spark.read.schema(STATION_PROFILE_SCHEMA).parquet(f"{folder}/habits")
        return cls(
            features, profiles, spark.read.parquet(f"{folder}/weights").first().asDict()
        )

    def with_score(self, examples: DataFrame) -> DataFrame:
        """Add each example's profile features, and the weighted sum of its features as `score`."""
        terms = (
            F.expr(expr) * self.weights[name] for name, expr in self.features.items()
        )
        score = sum(terms, lit(self.weights["intercept"]))
        return with_profile_features(examples, self.habits).withColumn("score", score)
