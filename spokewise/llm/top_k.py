"""Exact top-k search by integer inner product, with block-max pruning (Mallia et al., 2024).

Candidates are hashed to shards and queries to batches, and each task searches one shard for one
batch. A shard is split into blocks of neighbouring vectors. The index terms are the positive and
negative directions of each dimension. Each block stores the maximum of each term, so the
query-weighted sum of these maxima is an upper bound on every score in the block. Blocks are scored
exactly in descending order of their bounds, stopping at the first bound below the kth best score.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from spokewise.llm.rows import column
from spokewise.session import materialize, ship_package

_LONGS = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _kd_tree_order(
    vectors: np.ndarray, indices: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order rows by recursive splits on the highest-variance dimension, to tighten block bounds."""
    if len(indices) <= block_rows:
        return indices
    split_dim = vectors[indices].astype(np.float64).var(axis=0).argmax()
    indices = indices[np.argsort(vectors[indices, split_dim], kind="stable")]
    halves = np.split(indices, [math.ceil(len(indices) / block_rows / 2) * block_rows])
    return np.concatenate(
        [_kd_tree_order(vectors, half, block_rows) for half in halves]
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LONGS.min, _LONGS.max) if scores.dtype == object else scores


class BlockIndex:
    """Block-max index of one shard: its vectors grouped by block, and each block's term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = _kd_tree_order(vectors, np.arange(len(ids)), block_rows)
        blocks = np.pad(order, (0, -len(order) % block_rows), "edge").reshape(
            -1, block_rows
        )
        self.is_filler = np.arange(blocks.size).reshape(blocks.shape) >= len(order)
        self.ids = ids[blocks]
        self.forward = vectors[blocks]
        self.maxima = np.hstack([self.forward.max(axis=1), (-self.forward).max(axis=1)])
        self.blocks_scored = 0

    def search(self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int):
        """Return each query's top-k scores and their ids. Unfilled positions score -inf."""
        term_weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        upper_bounds = _clip_to_int64(term_weights @ self.maxima.T)
        top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        top_ids = np.zeros(top_scores.shape, np.int64)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            # A block whose bound equals the kth score may still contain a tie with a smaller id.
            active = active[
                upper_bounds[active, next_blocks[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            scores = _clip_to_int64(self.forward[blocks] @ queries[active, :, None])[
                :, :, 0
            ]
            scores[self.is_filler[blocks]] = -np.inf
            if excluded_ids is not None:
                scores[self.ids[blocks] == excluded_ids[active, None]] = -np.inf

            meets_threshold = scores.max(axis=1) >= top_scores[active, -1]
            to_update = active[meets_threshold]
            scores = np.hstack([top_scores[to_update], scores[meets_threshold]])
            ids = np.hstack([top_ids[to_update], self.ids[blocks[meets_threshold]]])
            rows = np.arange(len(to_update))[:, None]
            by_id = np.argsort(ids, axis=1)
            top = by_id[
                rows, np.argsort(-scores[rows, by_id], axis=1, kind="stable")[:, :k]
            ]
            top_scores[to_update], top_ids[to_update] = (
                scores[rows, top],
                ids[rows, top],
            )
        return top_scores, top_ids


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices in the fastest dtype that keeps all inner products exact."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
    for matrix, sizes, vectors in zip(matrices, lengths, columns):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    score_bound = width * math.prod(
        max(int(m.max()), -int(m.min()), 1) for m in matrices
    )
    dtype = (
        np.float32
        if score_bound <= 2**24
        else np.float64 if score_bound <= 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    valid_vectors = vectors.filter(
        isnotnull("id") & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_vectors.groupBy("id").agg(F.max("vector").alias("vector")))


def _shard_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row to a `bucket_col` value and replicate it for every `replica_col` value."""
    hashed = df.withColumn(bucket_col, pmod(xxhash64("id"), lit(n_buckets)).cast("int"))
    return hashed.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 16,
    shard_rows: int = 16_384,
    batch_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Find the `k` candidates with the highest inner product for each query, on integer vectors.

    Returns `query_id`, `rank` (from 1), the candidate's id and `score`. Ties go to the smaller id,
    and a query with fewer than `k` candidates gets them all. `block_rows`, `shard_rows` and
    `batch_rows` bound a task's memory and do not change the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and scores are clipped to the range of a long.
    Other columns are ignored and dropped. If either input is empty, so is the result.
    """
    if min(k, block_rows, shard_rows, batch_rows) < 1:
        raise ValueError("k and the sizes must be at least 1")
    columns = ["query_id", "id", "score"]

    def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_batch.num_rows or not shard.num_rows:
            return pa.table([np.empty(0, np.int64)] * len(columns), columns)
        query_ids = query_batch["id"].to_numpy()
        query_vectors, vectors = _to_padded_matrices(
            query_batch["vector"], shard["vector"]
        )
        index = BlockIndex(shard["id"].to_numpy(), vectors, block_rows)
        excluded_ids = query_ids if skip_own_id else None
        scores, ids = index.search(query_vectors, excluded_ids, min(k, shard.num_rows))
        hits = np.nonzero(scores > -np.inf)
        return pa.table(
            [query_ids[hits[0]], ids[hits], scores[hits].astype(np.int64)], columns
        )

    ship_package(queries.sparkSession)
    valid_queries, valid_candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    n_batches = math.ceil(max(valid_queries.count(), 1) / batch_rows)
    n_shards = math.ceil(max(valid_candidates.count(), 1) / shard_rows)
    # Tasks are compute-heavy relative to their input size, so Spark must not coalesce partitions.
    n_partitions = min(
        2 * n_batches * n_shards,
        64 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        df.repartition(n_partitions, "batch", "shard").groupBy("batch", "shard")
        for df in (
            _shard_and_replicate(valid_queries, "batch", n_batches, "shard", n_shards),
            _shard_and_replicate(
                valid_candidates, "shard", n_shards, "batch", n_batches
            ),
        )
    )
    shard_hits = left.cogroup(right).applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = shard_hits.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")
