"""Read potentially malformed CSV snapshots from a folder or from a column of file contents.

All readers share one grammar and return *lines*: `snapshot_id`, `is_header` and the first nine
fields as strings, mapped by position to the station columns. The schema probes check the headers.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokewise.functions.csv_fields import split_fields, split_lines, cast_strict
from spokewise.operators.shaping import with_pushdown_barrier, row_index_in_partition
from spokewise.schemas import STATION_COLUMNS, STATION_TYPES
from spokewise.sources.files import bounded_stream_reader


def _parse_csv_fields(lines_df: DataFrame) -> DataFrame:
    fields = (
        f"nullif(get(_fields, {i}), '') AS {name}"
        for i, name in enumerate(STATION_COLUMNS)
    )
    split_df = with_pushdown_barrier(lines_df, _fields=split_fields(col("line")))
    return split_df.selectExpr("snapshot_id", "is_header", *fields)


def explode_raw_lines(df: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per `line`, flagging the first as the header."""
    return df.select(
        "snapshot_id", posexplode(split_lines("content")).alias("place", "line")
    ).selectExpr("snapshot_id", "place = 0 AS is_header", "line")


def parse_snapshot_files(df: DataFrame) -> DataFrame:
    """Parse the lines of snapshots stored as one file per row."""
    return _parse_csv_fields(explode_raw_lines(df))


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    lines_df = reader.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines_df.filter(trim("line") != "")


def parse_text_lines(text_df: DataFrame, snapshot_id: int = 0) -> DataFrame:
    """Parse a batch from `stream_csv_folder`. Files can be any size, and each has a header."""
    df = text_df.withColumn("number", monotonically_increasing_id())
    min_ids_df = (
        df.filter("in_first_split").groupBy("file").agg(F.min("number").alias("number"))
    )
    # Safe to broadcast: one ID per file is far smaller than Spark's own file listing.
    headers_df = broadcast(min_ids_df.select("number", lit(True).alias("is_header")))
    lines_df = df.join(headers_df, "number", "left").fillna(False, ["is_header"])
    return _parse_csv_fields(
        lines_df.withColumn("snapshot_id", lit(snapshot_id).cast("bigint"))
    )


def read_snapshot_lines(
    spark: SparkSession, path: str, snapshot_id: int = 0
) -> DataFrame:
    """Read the lines of one snapshot from a file or a folder of part files."""
    return parse_text_lines(_read_text_lines(spark.read, path), snapshot_id)


def cast_station_columns(df: DataFrame) -> DataFrame:
    """Cast the nine string fields to their station column types. Malformed values become null."""
    return df.withColumns(
        {
            name: cast_strict(col(name), sql_type)
            for name, sql_type in STATION_TYPES.items()
        }
    )


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read CSV files with headers using the station schema, or an inferred one if `infer` is set."""
    if infer:
        return spark.read.csv(path, header=True, inferSchema=True)
    return to_station_rows(read_snapshot_lines(spark, path)).drop("snapshot_id")


def stream_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw lines of CSV files arriving in a folder, as input to `parse_text_lines`."""
    return _read_text_lines(bounded_stream_reader(spark, "value string"), folder)


def write_csv_files(df: DataFrame, folder: str) -> None:
    """Write the data lines of stored files, unchanged, to a new folder of CSV files with headers.

    Each task writes one file, rather than one small file per snapshot.
    """
    header = when(row_index_in_partition() == 0, ",".join(STATION_COLUMNS))
    lines_df = (
        explode_raw_lines(df)
        .filter("NOT is_header")
        .select(concat_ws("\n", header, "line"))
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(folder, lineSep="\r\n")


def to_station_rows(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and cast the remaining rows to the station column types."""
    return cast_station_columns(lines_df.filter("NOT is_header").drop("is_header"))
