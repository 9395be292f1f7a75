import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, when

from spokewise.llm.ordering import with_rank, with_prefix_sum
from spokewise.llm.queries import stratified_shards
from spokewise.llm.sharding import assign_shards, write_shards
from tests.compare import sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_ranks_and_prefix_sums_span_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).withColumn("side", when(col("id") >= 20, "hot"))
    ranks = sorted_rows(with_rank(df, "side", ["id"]), "id", "rank", "size")
    assert ranks == [(i, i, 20) if i < 20 else (i, i - 20, 280) for i in range(300)]
    prefix_sums = sorted_rows(with_prefix_sum(df, ["id"], "id"), "id", "total_before")
    assert prefix_sums == [(i, i * (i - 1) // 2) for i in range(300)]


def test_shards_are_stratified_and_independent_of_input_partitioning(spark):
    sizes = {"hot": 700, "b": 210, "c": 77, None: 14}
    docs = documents(spark, ["x"] * 1001, list(Counter(sizes).elements()))
    sharded_df = assign_shards(docs, 7)
    assert_balanced_and_contiguous(sharded_df.collect(), 7)
    counts = Counter(sorted_rows(sharded_df, "shard", "source"))
    assert all(
        abs(counts[s, name] - n / 7) <= 1 for s in range(7) for name, n in sizes.items()
    )
    assert sorted_rows(assign_shards(docs.repartition(5), 7)) == sorted_rows(sharded_df)
    assert sorted_rows(assign_shards(docs, 7, seed=1)) != sorted_rows(sharded_df)


def test_edge_case_rows_are_sharded_and_round_trip_through_parquet(
    odd_docs, no_docs, tmp_path
):
    sharded_df = assign_shards(odd_docs, 4)
    assert_balanced_and_contiguous(sharded_df.collect(), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            r
            for f in sorted(shard_dir.glob("part-*"))
            for r in pq.read_table(f).to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += rows
    assert Counter(tuple(row.values())[:5] for row in written_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {row["position"] for row in written_rows} == {"mine"}
    assert assign_shards(no_docs, 4).count() == 0


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(
        assign_shards(documents(spark, ["a", "b", "c"]), 24).collect(), 24
    )


def test_manifest_records_size_and_checksum_per_document(spark, sample_dir, sample):
    manifest = stratified_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(manifest, 24)
    encoded = {doc_id: row["text"].encode() for doc_id, row in sample.items()}
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest} == expected
