"""The seven data quality probes for station snapshots, and their result tables and metrics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    timestamp_seconds,
    try_subtract,
    unix_seconds,
    when,
)

from spokewise.functions.csv_fields import INFERRED_TYPES, infer_type_index
from spokewise.schemas import STATION_COLUMNS, STATION_TYPES
from spokewise.sinks.metrics import PROBE_NAMESPACE, MetricsTable
from spokewise.sources.snapshots import cast_station_columns

# Freshness threshold: the maximum median age of the stations in a snapshot.
MAX_AGE_SECONDS = 600

# SQL predicates that match the rows failing each row-level probe.
ROW_VIOLATION_CONDITIONS = {
    "null_latitude": "latitude IS NULL",
    "null_longitude": "longitude IS NULL",
    "negative_counts": "bikes_available < 0 OR docks_available < 0",
}
STALE_ON_ARRIVAL = f"last_updated < unix_seconds(received_at) - {MAX_AGE_SECONDS}"

COORDINATES = ("latitude", "longitude")


@dataclass(frozen=True)
class Probe:
    """A snapshot quality check that fails when its value exceeds the limit or is null."""

    column: str
    unit: str = "Count"
    limit: int = 0

    @property
    def name(self) -> str:
        return self.column.replace("_", "-")

    def fails(self) -> Column:
        return expr(f"coalesce({self.column} > {self.limit}, true)")


DUPLICATES_PROBE = Probe("duplicated_station_ids")
AGE_PROBE = Probe("station_last_updated_age", "Seconds", MAX_AGE_SECONDS)
PROBES = (
    DUPLICATES_PROBE,
    Probe("mistyped_fields"),
    Probe("misnamed_fields"),
    *map(Probe, ROW_VIOLATION_CONDITIONS),
    AGE_PROBE,
)


def approximate_median(column: Column | str) -> Column:
    """Estimate the median to within 1% rank error, using a fixed-size sketch."""
    return percentile_approx(column, 0.5, 100)


def median_within_file(column: Column | str) -> Column:
    """Compute the exact lower median. Only safe for stored files, which each fit in one row."""
    median_index = shiftright(count(column) - 1, 1).cast("int")
    return get(sort_array(collect_list(column)), median_index)


def _with_schema_check_columns(lines: DataFrame) -> DataFrame:
    """Add the header name and the inferred type index of both coordinate columns."""
    is_header, check_columns = col("is_header"), {}
    for name in COORDINATES:
        check_columns[f"{name}_header"] = when(is_header, col(name))
        check_columns[f"{name}_width"] = when(~is_header, infer_type_index(col(name)))
    return lines.withColumns(check_columns)


def _schema_violation_counts() -> list[Column]:
    """Return aggregates that count a snapshot's mistyped and misnamed coordinate columns.

    A column is misnamed if its header is wrong in any part file.
    """
    double_index = INFERRED_TYPES.index("double")
    mistyped = (
        f"bigint(max({name}_width) IS DISTINCT FROM {double_index})"
        for name in COORDINATES
    )
    misnamed = (
        f"bigint(every({name}_header <=> '{name}') FILTER (WHERE is_header) IS NOT TRUE)"
        for name in COORDINATES
    )
    return [
        expr(" + ".join(mistyped)).alias("mistyped_fields"),
        expr(" + ".join(misnamed)).alias("misnamed_fields"),
    ]


def _include_empty_snapshots(snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Add snapshots with no lines, counting both coordinates as mistyped and misnamed."""
    joined = snapshots.join(stats, "snapshot_id", "left")
    return joined.fillna(len(COORDINATES), ["mistyped_fields", "misnamed_fields"])


def infer_coordinate_schema(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the headers and inferred types of each snapshot's eighth and ninth fields.

    Reading with a fixed schema would hide any mismatch, so these come from the file's own header
    and values.
    """
    headers = [f"{name}_header" for name in COORDINATES]
    types = {
        f"{name}_type": get(lit(list(INFERRED_TYPES)), F.max(f"{name}_width"))
        for name in COORDINATES
    }
    stats = (
        _with_schema_check_columns(lines)
        .groupBy("snapshot_id")
        .agg(
            *(F.max(header).alias(header) for header in headers),
            *(inferred_type.alias(name) for name, inferred_type in types.items()),
            *_schema_violation_counts(),
        )
    )
    schemas = _include_empty_snapshots(snapshots.select("snapshot_id"), stats)
    return schemas.fillna("string", list(types))


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the station ids that appear more than once within a snapshot."""
    return (
        df.filter("station_id IS NOT NULL")
        .groupBy("snapshot_id", "station_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _evaluate_probes(stats: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert the `median` time to an age at `checked_at`, and set `failed` if any probe fails."""
    return (
        stats.withColumn(
            AGE_PROBE.column, try_subtract(unix_seconds("checked_at"), "median")
        )
        .withColumn("failed", greatest(*(probe.fails() for probe in PROBES)))
        .select(*passthrough_columns, *(probe.column for probe in PROBES), "failed")
    )


def compute_probe_values(
    snapshots: DataFrame,
    lines: DataFrame,
    median_fn: Callable[[Column], Column] = approximate_median,
) -> DataFrame:
    """Add the seven probe values and `failed` to each row of `snapshots`.

    `snapshots` must have `snapshot_id` and `checked_at`, the reference time for ages. Six probes
    share one aggregation; only the duplicate id probe needs a separate one.
    """
    stats = (
        cast_station_columns(_with_schema_check_columns(lines))
        .groupBy("snapshot_id")
        .agg(
            *_schema_violation_counts(),
            *(
                expr(f"count_if(NOT is_header AND ({condition}))").alias(name)
                for name, condition in ROW_VIOLATION_CONDITIONS.items()
            ),
            median_fn(expr("if(is_header, NULL, last_updated)")).alias("median"),
        )
    )
    duplicates = (
        find_duplicate_ids(lines.filter("NOT is_header"))
        .groupBy("snapshot_id")
        .agg(count("*").alias(DUPLICATES_PROBE.column))
    )
    all_stats = _include_empty_snapshots(
        snapshots, stats.join(duplicates, "snapshot_id", "left")
    )
    return _evaluate_probes(
        all_stats.fillna(0, [DUPLICATES_PROBE.column, *ROW_VIOLATION_CONDITIONS]),
        *snapshots.columns,
    )


def probe_table(df: DataFrame, now: int) -> DataFrame:
    """Run the seven probes on any table in snapshot column order, returning one row per probe.

    Coordinate names and types are checked using the table's schema. Ages are measured as of the
    epoch second `now`.
    """
    if len(df.columns) != len(STATION_COLUMNS):
        raise ValueError(f"expected the nine station columns, got {df.columns}")
    fields = dict(zip(STATION_COLUMNS, df.dtypes))
    typed_df = df.toDF(*STATION_COLUMNS).withColumns(
        {name: col(name).try_cast(sql_type) for name, sql_type in STATION_TYPES.items()}
    )
    duplicates = find_duplicate_ids(typed_df.withColumn("snapshot_id", lit(0)))
    stats = typed_df.agg(
        *(
            expr(f"count_if({condition})").alias(name)
            for name, condition in ROW_VIOLATION_CONDITIONS.items()
        ),
        approximate_median("last_updated").alias("median"),
    ).withColumns(
        {
            DUPLICATES_PROBE.column: duplicates.select(count("*")).scalar(),
            "mistyped_fields": lit(
                sum(fields[name][1] != "double" for name in COORDINATES)
            ),
            "misnamed_fields": lit(
                sum(fields[name][0] != name for name in COORDINATES)
            ),
            "checked_at": timestamp_seconds(lit(now)),
        }
    )
    return unpivot_probe_values(_evaluate_probes(stats))


def unpivot_probe_values(probe_values: DataFrame) -> DataFrame:
    """Unpivot probe values to seven rows per snapshot: `probe`, `failed`, `value` and `unit`."""
    result_structs = (
        struct(
            lit(probe.name).alias("probe"),
            probe.fails().alias("failed"),
            col(probe.column).alias("value"),
            lit(probe.unit).alias("unit"),
        )
        for probe in PROBES
    )
    passthrough_columns = probe_values.drop(
        "failed", *(probe.column for probe in PROBES)
    ).columns
    return probe_values.select(*passthrough_columns, inline(array(*result_structs)))


def publish_probe_metrics(results: DataFrame, metrics: MetricsTable) -> None:
    """Append one metric per probe result, tagged with its snapshot's `job_flow_id`."""
    metrics.append(
        results.select(
            lit(PROBE_NAMESPACE).alias("namespace"),
            col("probe").alias("metric"),
            col("value").cast("double"),
            "unit",
            col("checked_at").alias("event_time"),
            col("snapshot_id").alias("event_id"),
            expr("map('JobFlowId', job_flow_id)").alias("dimensions"),
        )
    )


def filter_reportable_results(results: DataFrame) -> DataFrame:
    """Return the results reported to operators: all failures and every age probe result."""
    return results.filter(col("failed") | (col("probe") == AGE_PROBE.name))
