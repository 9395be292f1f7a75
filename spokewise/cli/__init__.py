"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokewise.cli import batch, models, streams
from spokewise.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spokewise", description="Spark jobs for bike-share feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.commands, *batch.commands, *models.commands):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 if a check fails, and 2 on a usage error."""
    options = build_parser().parse_args(argv)
    app_name = f"spokewise-{options.command}"
    spark_conf = dict(options.conf)
    spark = SparkSession.getActiveSession() or build_session(
        app_name, settings=spark_conf
    )
    return options.run(spark, options) or 0
