"""Commands for training models on readings and scoring new readings."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spokewise.cli.commands import (
    READINGS_OPTION,
    CommandRegistry,
    folder,
    option,
    load_readings,
)
from spokewise.models import faults, forecast, stockout, usage
from spokewise.sinks.versions import VersionStore

commands = CommandRegistry()

MODEL_KINDS = {
    "forecast": forecast,
    "stockout": stockout,
    "usage": usage,
    "faults": faults,
}
MODEL_KIND_OPTION = option("kind", "the kind of model", choices=MODEL_KINDS)


@commands.add(
    MODEL_KIND_OPTION, READINGS_OPTION, folder("--model", "a new folder for the model")
)
def learn(spark: SparkSession, options: Namespace) -> None:
    """Train a model on readings and save it."""
    MODEL_KINDS[options.kind].learn(load_readings(spark, options), options.model)


@commands.add(
    MODEL_KIND_OPTION,
    READINGS_OPTION,
    folder("--model", "the folder of a stored model"),
    folder("--output", "where the results are published as a new version"),
)
def apply(spark: SparkSession, options: Namespace) -> None:
    """Apply a saved model: predict each station's next hour, or classify stations or days."""
    predictions = MODEL_KINDS[options.kind].apply(
        load_readings(spark, options), options.model
    )
    VersionStore(spark, options.output).store(predictions)
