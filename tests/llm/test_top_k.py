import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from spokewise.llm.queries import nearest_embeddings
from spokewise.llm.queries_sql import NEAREST_EMBEDDINGS
from spokewise.llm.top_k import BlockIndex, quantize, top_k_search
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, k):
    def score(left, right):
        return max(-(2**63), min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))

    for query_id, query in sorted(vectors.items()):
        ranked = sorted(
            (-score(query, v), i) for i, v in vectors.items() if i != query_id
        )
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("reach", [2, 100_000, 2**40])
def test_sharded_batched_search_matches_brute_force(spark, reach):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-reach, reach, (90, 3)).tolist())
    )
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = top_k_search(df, df, 4, block_rows=4, shard_rows=25, batch_rows=40)
    assert sorted_rows(result_df) == list(brute_force_top_k(vectors, 4))


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (32, 8)), 64, 0) + rng.integers(
        0, 3, (2048, 8)
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    index = BlockIndex(np.arange(2048), vectors, 16)
    scores, _ = index.search(vectors[:20], None, 5)
    assert (scores == -np.sort(-vectors[:20] @ vectors.T)[:, :5]).all()
    assert index.blocks_scored < 0.2 * 20 * 128


def test_handles_edge_case_rows(spark):
    valid = {1: [1, 2], 2: [1, 2], 3: [-5], 4: [], -5: [0, 0, 9]}
    ignored = [(1, [1, 2]), (2, [0, 7]), (6, None), (7, [1, None]), (None, [9, 9])]
    df = with_clashing_columns(
        spark.createDataFrame([*valid.items(), *ignored], SCHEMA)
    )
    assert sorted_rows(top_k_search(df, df, 9)) == list(brute_force_top_k(valid, 9))
    empty_df = df.limit(0)
    assert (
        top_k_search(df, empty_df, 3).count()
        == top_k_search(empty_df, df, 3).count()
        == 0
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [None], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [vector for (vector,) in df.select(quantize(col("v"))).collect()]
    assert actual == [[128, -1], None, None, None, None]


def test_sample_matches_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, sample_dir).toArrow(), expected)
