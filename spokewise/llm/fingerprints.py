"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest maps to one cell in each of three subtables, and a cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels all
shared paragraphs. The difference is decoded by peeling: a digest is read from a pure cell (one with
a single digest) and removed from all its cells, exposing more pure cells until the sketch is empty.

Peeling fails if the versions differ in too many paragraphs. It is then retried with a sketch four
times as large: the digests are partitioned into four stripes, each with a standard-size sketch.
Only stripes that fail again are split further, so the cost stays near linear for very long texts.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spokewise.llm.rows import column, let
from spokewise.operators.shaping import with_pushdown_barrier, union_all
from spokewise.session import materialize

NUM_SUBTABLES = 3
SUBTABLE_BITS = 4
NUM_CELLS = NUM_SUBTABLES << SUBTABLE_BITS
STRIPE_BITS = 2

_CELLS_TYPE = "array<struct<count:int,digests:long,checks:long>>"


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 hash (seed 42) of each distinct paragraph (non-blank line)."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = transform(lines, lambda line: btrim(line, lit(" \t\r\f\v")))
    non_blank = F.filter(paragraphs, lambda paragraph: paragraph != "")
    return array_distinct(transform(non_blank, lambda paragraph: xxhash64(paragraph)))


def _checksum(digest: Column) -> Column:
    """Hash a digest to get its checksum, whose low bits also select the digest's cells."""
    return xxhash64(digest)


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checks")
    )


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    return _cell(
        left["count"] + sign * right["count"],
        left.digests.bitwiseXOR(right.digests),
        left.checks.bitwiseXOR(right.checks),
    )


def _is_empty(cell: Column) -> Column:
    return (cell["count"] == 0) & (cell.digests == 0) & (cell.checks == 0)


def _is_pure(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (_checksum(cell.digests) == cell.checks)


def _build_sketch_from_entries(entries: Column) -> Column:
    """Aggregate entries (single-digest cells) into a sketch."""
    subtable_size = 1 << SUBTABLE_BITS
    selectors = ", ".join(
        f"struct({(subtable_size - 1) << shift}L AS mask, {bucket << shift}L AS bits)"
        for shift in range(0, NUM_SUBTABLES * SUBTABLE_BITS, SUBTABLE_BITS)
        for bucket in range(subtable_size)
    )
    empty_cell = _cell(lit(0), lit(0).cast("long"), lit(0).cast("long"))

    def build_cells(entries: Column) -> Column:
        def build_cell(selector: Column) -> Column:
            matches = F.filter(
                entries, lambda e: e.checks.bitwiseAND(selector.mask) == selector.bits
            )
            return aggregate(
                matches, empty_cell, lambda acc, e: _combine_cells(acc, e, 1)
            )

        return transform(expr(f"array({selectors})"), build_cell)

    return let(entries, build_cells)


def build_sketch(digests: Column) -> Column:
    """Build a sketch (an array of cells) from an array of distinct digests."""
    return _build_sketch_from_entries(
        transform(digests, lambda d: _cell(lit(1), d, _checksum(d)))
    )


def subtract_sketches(left: Column, right: Column) -> Column:
    """Return the symmetric difference sketch, counting `left` digests as +1 and `right` as -1."""
    return zip_with(left, right, lambda x, y: _combine_cells(x, y, -1))


def peel(diff_sketch: Column) -> Column:
    """Decode a difference sketch into a struct of `removed` and `added` digests and `complete`.

    If `complete` is false, the sketch was too small and the lists are partial.
    """

    def build_state(cells: Column, recovered: Column) -> Column:
        def with_pure_cells(cells: Column) -> Column:
            pure = array_distinct(F.filter(cells, _is_pure))
            return struct(
                cells.alias("cells"), pure.alias("pure"), recovered.alias("found")
            )

        return let(cells, with_pure_cells)

    def peel_step(state: Column, _: Column) -> Column:
        remaining = subtract_sketches(
            state.cells, _build_sketch_from_entries(state.pure)
        )
        next_state = build_state(remaining, concat(state.found, state.pure))
        return when(size(state.pure) > 0, next_state).otherwise(state)

    def finalize(state: Column) -> Column:
        return struct(
            F.filter(state.found, lambda cell: cell["count"] > 0).digests.alias(
                "removed"
            ),
            F.filter(state.found, lambda cell: cell["count"] < 0).digests.alias(
                "added"
            ),
            forall(state.cells, _is_empty).alias("complete"),
        )

    # Each step that recovers a digest permanently empties a cell, so NUM_CELLS steps are enough.
    steps = sequence(lit(1), lit(NUM_CELLS))
    return aggregate(
        steps, build_state(diff_sketch, array().cast(_CELLS_TYPE)), peel_step, finalize
    )


def fingerprint(digests: Column) -> Column:
    """Serialize the sketch of `digests` as comma-separated `count:digests:checks` cells.

    Empty cells are written as empty strings.
    """

    def serialize_cell(cell: Column) -> Column:
        serialized = concat_ws(
            ":", cell["count"], F.hex(cell.digests), F.hex(cell.checks)
        )
        return when(cell["count"] > 0, serialized).otherwise("")

    return array_join(transform(build_sketch(digests), serialize_cell), ",")


def deserialize_sketch(text: Column) -> Column:
    """Parse a stored fingerprint for `subtract_sketches` and `peel`, without the source text."""

    def parse_cell(fields: Column) -> Column:
        digests, checksums = (conv(fields[i], 16, -10).cast("long") for i in (1, 2))
        return _cell(fields[0].cast("int"), digests, checksums)

    def split_fields(serialized: Column) -> Column:
        return split(when(serialized == "", "0:0:0").otherwise(serialized), ":")

    return transform(transform(split(text, ","), split_fields), parse_cell)


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to use all cores. Spark coalesces by size, but digests are small and CPU-heavy."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def _peel_stripes(stripes: DataFrame) -> DataFrame:
    """Peel each stripe, retaining the input digests only for failed stripes that need a retry."""
    diff_sketch = subtract_sketches(build_sketch(col("old")), build_sketch(col("new")))
    peeled = with_pushdown_barrier(stripes, outcome=peel(diff_sketch)).select(
        "*", "outcome.*"
    )
    retry_digests = {side: when(~col("complete"), col(side)) for side in ("old", "new")}
    return peeled.withColumns(retry_digests).drop("outcome")


def _split_failed_stripes(failed: DataFrame, depth: int) -> DataFrame:
    def is_in_stripe(digest: Column) -> Column:
        bits = shiftrightunsigned(digest, depth * STRIPE_BITS)
        return pmod(bits, lit(1 << STRIPE_BITS)) == col("stripe")

    stripes = failed.withColumn("stripe", explode(lit(list(range(1 << STRIPE_BITS)))))
    digest_cols = (F.filter(side, is_in_stripe).alias(side) for side in ("old", "new"))
    return stripes.select("pair", "id", "n_old", *digest_cols)


def compare_versions(
    pairs: DataFrame, old_digests: Column, new_digests: Column, id_col: str = "doc_id"
) -> DataFrame:
    """Diff the two document versions in each row, given the `paragraph_digests` of both.

    Returns the id, the sorted `removed` and `added` digests, the Jaccard similarity `likeness`
    (shared paragraphs over all paragraphs) and the number of peeling `attempts`.

    Null, empty and blank texts have no paragraphs, and two such texts have similarity 1. Paragraph
    order and duplicates are ignored. The diff is complete for texts of any length. Each input row
    produces one output row, including duplicates and null ids. No other column is read or kept.
    """
    digest_cols = {
        name: coalesce(digests, array().cast("array<long>"))
        for name, digests in (("old", old_digests), ("new", new_digests))
    }
    pair_digests = pairs.select(
        column(id_col).alias("id"),
        *(digests.alias(name) for name, digests in digest_cols.items()),
    )
    stripes = _repartition_for_parallelism(pair_digests).withColumns(
        {"pair": monotonically_increasing_id(), "n_old": size("old")}
    )

    decoded = []
    # A stripe with one differing digest always decodes, so the loop ends before digest bits run out.
    for depth in count():
        peeled = materialize(_peel_stripes(stripes))
        decoded.append(peeled.filter("complete").withColumn("attempts", lit(depth + 1)))
        failed = peeled.filter("NOT complete")
        if failed.isEmpty():
            break
        stripes = _repartition_for_parallelism(_split_failed_stripes(failed, depth))

    diff_aggs = (
        sort_array(flatten(collect_list(s))).alias(s) for s in ("removed", "added")
    )
    by_pair = union_all(decoded).groupBy("pair", "id", "n_old")
    n_shared = col("n_old") - size("removed")
    n_union = col("n_old") + size("added")
    return by_pair.agg(*diff_aggs, F.max("attempts").alias("attempts")).select(
        col("id").alias(id_col),
        "removed",
        "added",
        coalesce(try_divide(n_shared, n_union), lit(1.0)).alias("likeness"),
        "attempts",
    )
