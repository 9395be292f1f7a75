"""Near-duplicate document detection with SimHash.

Only distinct fingerprints are searched, so exact duplicates add no search cost. When split into
radius + m bit fields, two fingerprints within the Hamming radius match on at least m fields, and so
share a bucket in the table for that field combination (Manku et al., 2007). Buckets are compared
bit-sliced, in tiles of bounded size. A tile emits at most one edge per fingerprint, which preserves
its connected components without enumerating all pairs.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from spokewise.llm.batches import (
    concat_ranges,
    split_words,
    lengths_to_offsets,
    iter_text_chunks,
)
from spokewise.llm.bit_planes import BITS, find_cluster_roots
from spokewise.llm.rows import row_field, wrap_with_key, unwrap_rows
from spokewise.operators.graphs import connected_components
from spokewise.session import materialize, ship_package

HASH_SEED = 42
CHUNK_BYTES = 1 << 20
TILE_ROWS = 16_384
# Bucket keys are sized so that at most this many unrelated fingerprints collide by chance.
CHANCE_BUCKET_ROWS = 256
MAX_KEY_FIELDS = 3

_TILE_KEY_COLUMNS = ("table", "bucket", "low_part", "high_part")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _build_shingles(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    words, n_words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(n_words)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = np.repeat(offsets[1:], n_shingles)
    parts = [
        words.take(pa.array(starts + i, mask=starts + i >= ends)) for i in range(width)
    ]
    shingles = pc.binary_join_element_wise(
        *parts, pa.scalar(" ", words.type), null_handling="skip"
    )
    return shingles.cast(pa.large_binary()), n_shingles


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint: the bits set in over half of its shingles' XXH64 hashes."""
    shingles, counts = _build_shingles(texts, shingle_words)
    digests = map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(HASH_SEED))
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    histograms = (
        np.bincount(bin_offsets + col, minlength=len(texts) * 256)
        for col in hash_bytes.T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _compute_fingerprints(
    keyed_df: DataFrame, shingle_words: int, text_col: str, id_col: str
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            fingerprints = pa.array(compute_simhashes(chunk["text"], shingle_words))
            yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)

    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    ship_package(keyed_df.sparkSession)
    texts = keyed_df.select(
        "key", row_field(id_col).alias("id"), row_field(text_col).alias("text")
    )
    schema = texts.drop("text").schema.add("fingerprint", "long")
    return materialize(texts.mapInArrow(fingerprint_batches, schema))


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within `radius` are equal under at least one."""
    for n_key_fields in range(1, MAX_KEY_FIELDS + 1):
        n_fields = radius + n_key_fields
        if n_fingerprints <= CHANCE_BUCKET_ROWS << BITS * n_key_fields // n_fields:
            break
    fields = [
        sum(1 << bit for bit in range(start, BITS, n_fields))
        for start in range(n_fields)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(fields, n_key_fields)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _assign_tiles(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Assign fingerprints to buckets, splitting oversized ones into one tile per pair of parts."""
    masks = lit(table_masks(radius, fingerprints.count())).cast("array<long>")
    entries = fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    )
    entries = entries.selectExpr(
        "fingerprint", "`table`", "fingerprint & mask AS bucket"
    )
    sizes = entries.groupBy("table", "bucket").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), F.col("parts"))
    other_part = F.col("other_part")
    return (
        entries.join(
            materialize(sizes.filter("parts > 1")), ["table", "bucket"], "left"
        )
        .fillna({"parts": 1})
        .withColumn("other_part", explode(sequence(lit(0), F.col("parts") - 1)))
        .filter((part != other_part) | (F.col("parts") == 1))
        .withColumns(
            {
                "low_part": least(part, other_part),
                "high_part": greatest(part, other_part),
            }
        )
        .select(*_TILE_KEY_COLUMNS, "fingerprint")
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding (fingerprints, tile sizes)."""
    rows = np.empty((0, len(_TILE_KEY_COLUMNS) + 1), np.int64)
    for batch in batches:
        rows = np.vstack(
            [rows, np.column_stack([values.to_numpy() for values in batch.columns])]
        )
        tile_ends = np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)) + 1
        if len(tile_ends):
            yield rows[: tile_ends[-1], -1].copy(), np.diff(tile_ends, prepend=0)
            rows = rows[tile_ends[-1] :]
    if len(rows):
        yield rows[:, -1].copy(), np.array([len(rows)])


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return spanning edges (`one`, `other`) between distinct fingerprints.

    They give the same connected components as the full set of pairs within `radius`.
    """

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, tile_sizes in _iter_complete_tiles(batches):
            tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
            roots = values[
                find_cluster_roots(values.view(np.uint64), tile_ends, radius)
            ]
            is_child = roots != values
            yield pa.record_batch({"one": roots[is_child], "other": values[is_child]})

    if not 0 <= radius < BITS or tile_rows < 1:
        raise ValueError(
            f"the distance must be from 0 to {BITS - 1}, and tile_rows positive"
        )
    ship_package(fingerprints.sparkSession)
    tiles = _assign_tiles(fingerprints, radius, tile_rows).repartition(
        *_TILE_KEY_COLUMNS
    )
    sorted_tiles = tiles.sortWithinPartitions(*_TILE_KEY_COLUMNS, "fingerprint")
    return sorted_tiles.mapInArrow(find_tile_edges, "one long, other long").distinct()


def _find_group_representatives(
    doc_fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Map each fingerprint to its group's `first` document by (`id`, `key`). Null ids sort last."""
    first_doc = F.min(struct(isnull("id").alias("nameless"), "id", "key")).alias(
        "first"
    )
    fingerprints = materialize(doc_fingerprints.groupBy("fingerprint").agg(first_doc))
    edges = find_spanning_edges(fingerprints.select("fingerprint"), radius, tile_rows)
    components = connected_components(edges, group=[], edges_per_task=0)
    labelled = fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    label = coalesce("component", "fingerprint").alias("label")
    labelled = materialize(labelled.select("fingerprint", "first", label))
    representatives = materialize(
        labelled.groupBy("label").agg(F.min("first").alias("first"))
    )
    return (
        labelled.drop("first")
        .join(representatives, "label")
        .select("fingerprint", "first")
    )


def assign_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each row's id, `fingerprint` (a long) and `component_id`, its group's minimum id.

    Groups are connected components, with an edge between fingerprints within Hamming distance
    `max_distance`. Texts are split on ASCII whitespace, A to Z are lowercased, and nothing is
    truncated. `tile_rows` bounds a task's memory and does not change the result.

    A text of fewer than `shingle_words` words is one shingle. Null, empty and blank texts have
    fingerprint 0 and are grouped like any other. A bit set in exactly half of the hashes is 0.
    Duplicate rows each get a result, and `component_id` is null only if all ids in the group are.
    Other columns are ignored and dropped. Empty input gives an empty result.
    """
    doc_fingerprints = _compute_fingerprints(
        wrap_with_key(docs, id_col), shingle_words, text_col, id_col
    )
    grouped = doc_fingerprints.join(
        _find_group_representatives(doc_fingerprints, max_distance, tile_rows),
        "fingerprint",
    )
    return grouped.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Deduplicate documents, keeping the first row with the minimum id in each group.

    Groups are defined as in `assign_near_duplicate_groups`. All input columns are preserved.
    """
    keyed_df = wrap_with_key(docs, id_col)
    doc_fingerprints = _compute_fingerprints(keyed_df, shingle_words, text_col, id_col)
    representative_keys = _find_group_representatives(
        doc_fingerprints, max_distance, tile_rows
    ).select("first.key")
    return unwrap_rows(keyed_df.join(representative_keys.distinct(), "key"))
