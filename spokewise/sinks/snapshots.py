"""A CSV snapshot sink that publishes the mart to downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate

from spokewise import schemas
from spokewise.sinks.versions import VersionStore

# Consumers expect one station per line, so embedded newlines become Unicode control pictures.
# Control pictures already in the text are escaped, so `CsvSnapshot.read` can decode losslessly.
_BREAKS, _PICTURES = "\n\r", "␊␍"
_ESCAPES = {"␛": "␛0", "␊": "␛1", "␍": "␛2"}
_TEXT_COLUMNS = ("station_id", "name")


def _escape_newlines(text: Column) -> Column:
    for character, escaped in _ESCAPES.items():
        text = F.replace(text, lit(character), lit(escaped))
    for line_break, placeholder in zip(_BREAKS, _PICTURES):
        text = F.replace(text, lit(line_break), lit(placeholder))
    return text


def _unescape_newlines(text: Column) -> Column:
    text = translate(text, _PICTURES, _BREAKS)
    for character, escaped in reversed(_ESCAPES.items()):
        text = F.replace(text, lit(escaped), lit(character))
    return text


class CsvSnapshot:
    """A versioned CSV table with a header, the nine station columns and one station per line."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        single_file: bool = False,
        retire_after: float | None = None,
    ):
        """`single_file` writes each version in a single task; use it for small marts only.

        Superseded versions are retained for `retire_after` seconds, or indefinitely by default.
        """
        self._spark = spark
        self._single_file = single_file
        self.versions = VersionStore(spark, root, retire_after)

    def replace(self, stations_df: DataFrame) -> str:
        """Publish `stations_df` as the current version and return its folder."""
        df = stations_df.select(*schemas.STATION_COLUMNS)
        df = df.withColumns(
            {name: _escape_newlines(col(name)) for name in _TEXT_COLUMNS}
        )
        if self._single_file:
            df = df.coalesce(1)
        writer = df.write.format("csv").options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        return self.versions.publish(writer)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a `foreachBatch` micro-batch in any output mode. Empty batches are skipped."""
        if not batch_df.isEmpty():
            self.replace(batch_df)

    def read(self) -> DataFrame:
        """Read the current version exactly as written, preserving empty strings and newlines."""
        folder = self.versions.current()
        reader = self._spark.read.schema(schemas.STATION_SCHEMA).options(
            header=True, nullValue="\0"
        )
        df = reader.format("csv").load([folder] if folder else [])
        return df.withColumns(
            {name: _unescape_newlines(col(name)) for name in _TEXT_COLUMNS}
        )
