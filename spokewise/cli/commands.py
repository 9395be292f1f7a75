"""Command registration and shared CLI options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas
from spokewise.plans.monitoring import read_job_flow_id
from spokewise.plans.probes import filter_reportable_results

Option = Callable[[argparse.ArgumentParser], object]
CommandHandler = Callable[[SparkSession, argparse.Namespace], int | None]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring."""

    run: CommandHandler
    options: Sequence[Option]

    def add_to(self, subparsers) -> None:
        description = inspect.getdoc(self.run)
        name = self.run.__name__.replace("_", "-")
        parser = subparsers.add_parser(name, help=description.splitlines()[0])
        parser.description = description
        parser.set_defaults(run=self.run)
        for add_option in (*self.options, CONF_OPTION):
            add_option(parser)


class CommandRegistry(list[Command]):
    def add(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a function as a command with the given options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(handler, options))
            return handler

        return register


def option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _not_blank(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def folder(name: str, help_text: str) -> Option:
    return option(name, help_text, required=True, type=_not_blank, metavar="FOLDER")


def topic(name: str, help_text: str) -> Option:
    help_text = f"{help_text}: kafka://servers/name, or a folder of messages"
    return option(name, help_text, required=True, type=_not_blank, metavar="TOPIC")


def _assignment(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not key or not value:
        raise argparse.ArgumentTypeError("expected a name, an equals sign and a value")
    return key, value


def sources_option(
    help_text: str, allowed_feeds: Sequence[str] | None = None
) -> Option:
    """Build the repeatable `--source FEED=ADDRESS` option, limited to `allowed_feeds` if given."""

    def parse_source(text: str) -> tuple[str, str]:
        feed, address = _assignment(text)
        if allowed_feeds and feed not in allowed_feeds:
            raise argparse.ArgumentTypeError(
                f"the feed must be one of {', '.join(allowed_feeds)}"
            )
        return feed, address

    kwargs = {"required": True, "action": "append", "metavar": "FEED=ADDRESS"}
    return option(
        "--source", f"{help_text}; may be repeated", type=parse_source, **kwargs
    )


CONF_OPTION = option(
    "--conf", "a Spark setting KEY=VALUE", action="append", type=_assignment, default=[]
)
REJECTS_OPTION = folder("--rejects", "the table that rejected messages are added to")
SNAPSHOT_OPTION = folder(
    "--snapshot", "where the versions of the CSV snapshot are published"
)
SINGLE_FILE_OPTION = option(
    "--single-file", "write each snapshot as one file", action="store_true"
)
READINGS_OPTION = folder("--readings", "Parquet files of station readings")
SECURITY_PROTOCOL_OPTION = option(
    "--security-protocol", "how to talk to Kafka brokers", default="PLAINTEXT"
)
NOW_OPTION = option(
    "--now", "the epoch second to measure ages at; by default the present", type=int
)
JOB_INFO_OPTION = option(
    "--job-info", "a JSON file whose jobFlowId tags the metrics", metavar="FILE"
)


def job_flow_id(spark: SparkSession, options: argparse.Namespace) -> str:
    """Return the job flow ID from the `--job-info` file if given, else the Spark application ID."""
    if options.job_info:
        return read_job_flow_id(spark, options.job_info)
    return spark.sparkContext.applicationId


def load_readings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.READING_SCHEMA).parquet(options.readings)


def report_probes(results: DataFrame) -> int:
    """Print a snapshot's age and failed probes. Return 1 if any probe failed, otherwise 0."""
    reportable_results = filter_reportable_results(results).collect()
    for result in reportable_results:
        status = "FAILED" if result.failed else "ok"
        print(f"{result.probe}: {result.value} {result.unit} {status}")
    return int(any(result.failed for result in reportable_results))
