"""Exact BM25 nearest-neighbour search over the unused documents of a corpus.

The index is stored in the shared directory, one file per shard, and streamed by tasks. Document
frequencies and mean length are corpus-wide and every seed queries every shard, so results do not
depend on sharding. Each shard is a list of documents with their terms, so seed lookup and removal
of used documents run natively in Spark, and only scoring runs in Python.
"""

import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    conv,
    lit,
    pmod,
    shiftright,
    size,
    substring,
    transform,
    xxhash64,
)

from spokewise import storage
from spokewise.llm.batches import ROW_BYTES, lengths_to_offsets, segment_sums
from spokewise.llm.bm25 import Bm25Index, Corpus, Queries
from spokewise.session import overridden, create_scratch_dir

SHARD_SCHEMA = (
    "shard long, n_bytes long, n_words long, n_tokens long, n_terms long, keys array<long>, "
    "tokens array<long>, terms array<string>, spread array<long>, postings binary"
)
SHARDS_PER_TASK = 64
# Approximate number of shard terms per bucket when aggregating document frequencies.
TERMS_PER_BUCKET = 250_000
# Number of task results merged at each node of the tree reduction.
FAN_IN = 16
# Compact the stored index once at most this fraction of its tokens is still unused.
COMPACTION_THRESHOLD = 0.7

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each row is a whole shard, so default batches would use hundreds of megabytes of off-heap memory.
_SMALL_BATCH_CONF = {BATCH_BYTES_SETTING: "64k"}
# Allow small, compacted shards to be scored in one batch.
_SEARCH_BATCH_CONF = {BATCH_BYTES_SETTING: "2m"}
_PUNCTUATION = ".,;:!?\"'()[]"
_PICKLED_SCHEMA = "content binary"
_DOC_FREQUENCY_SCHEMA = "bucket long, shard long, spread array<long>, terms array<long>"
_DOCUMENT_DTYPE = [("key", "i8"), ("number", "i8"), ("tokens", "i8")]
_MATCH_DTYPE = [*_DOCUMENT_DTYPE, ("query", "i4"), ("score", "f8")]
_INDEX_SCHEMA = (
    "content array<struct<key long, number long, tokens long, length long, n_terms long, "
    "terms binary, counts binary, spread binary>>"
)
_SCORING_FIELDS = ("key", "number", "tokens", "length", "n_terms", "terms", "counts")


class Document(NamedTuple):
    key: int
    number: int
    tokens: int


def _to_single_row_array(value: object) -> pa.Array:
    """Wrap a value in a one-row array. Arrow arrays become lists without conversion to Python."""
    if isinstance(value, pa.Array):
        return pa.ListArray.from_arrays([0, len(value)], value)
    return pa.array([value])


def build_shard_row(
    texts: pa.RecordBatch,
    token_counts: np.ndarray,
    words: pa.Array,
    codes: np.ndarray,
    doc_lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build a `SHARD_SCHEMA` row from (`key`, `text`) rows and `dictionary_encode_words` output."""
    terms = pc.dictionary_encode(pc.utf8_lower(pc.ascii_trim(words, _PUNCTUATION)))
    index = Bm25Index(terms.indices.to_numpy()[codes], doc_lengths)
    n_bytes = pc.binary_length(texts["text"]).fill_null(0).to_numpy().sum()
    row = {
        "shard": texts["key"][0].as_py(),
        "n_bytes": int(n_bytes) + ROW_BYTES * len(texts),
        "n_words": int(doc_lengths.sum()),
        "n_tokens": int(token_counts.sum()),
        "n_terms": len(terms.dictionary),
        "keys": texts["key"].to_numpy(),
        "tokens": token_counts,
        "terms": terms.dictionary.cast(pa.string()),
        "spread": index.spread,
        "postings": zlib.compress(pickle.dumps(index), 1),
    }
    return pa.record_batch(
        {name: _to_single_row_array(value) for name, value in row.items()}
    )


def _compute_doc_frequencies(shards_df: DataFrame, n_buckets: int) -> DataFrame:
    """Compute corpus-wide document frequencies for each shard's terms, grouped by `bucket`.

    Hashes of terms found in multiple documents are replaced by compact ids shared across shards.
    """

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, doc_freqs, terms in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            term_buckets = terms.values.to_numpy() % n_buckets
            order = np.argsort(term_buckets, kind="stable")
            bucket_ids, bucket_sizes = np.unique(term_buckets, return_counts=True)
            to_lists = partial(
                pa.ListArray.from_arrays,
                lengths_to_offsets(bucket_sizes).astype(np.int32),
            )
            lists = (to_lists(cell.values.take(order)) for cell in (doc_freqs, terms))
            columns = [bucket_ids, np.full(len(bucket_ids), shard.as_py()), *lists]
            yield pa.record_batch(columns, ["bucket", "shard", "spread", "terms"])

    def sum_frequencies(group: pa.Table) -> pa.Table:
        terms, doc_freqs = (
            pc.list_flatten(group[name]).to_numpy() for name in ("terms", "spread")
        )
        term_indices = np.unique(terms, return_inverse=True)[1]
        offsets = lengths_to_offsets(
            pc.list_value_length(group["terms"]).to_numpy()
        ).astype(np.int32)
        totals = np.bincount(term_indices, doc_freqs).astype(np.int64)
        term_ids = np.cumsum(totals > 1) * n_buckets + group["bucket"][0].as_py()
        lists = (
            pa.ListArray.from_arrays(offsets, values[term_indices])
            for values in (totals, term_ids)
        )
        return pa.table([group["bucket"], group["shard"], *lists], group.column_names)

    terms_df = shards_df.select("shard", "spread", "terms")
    return (
        terms_df.mapInArrow(split_by_bucket, _DOC_FREQUENCY_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_frequencies, _DOC_FREQUENCY_SCHEMA)
    )


def _pack_uints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack segments of the given `lengths` as bytes, using the smallest uint dtype that fits all."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return pa.array(
        [
            segment.tobytes()
            for segment in np.split(downcast, lengths_to_offsets(lengths)[1:-1])
        ]
    )


def _unpack_uints(content: bytes, count: int) -> np.ndarray:
    return np.frombuffer(content, f"u{len(content) // count if count else 1}")


def _to_pickled_batch(value: object) -> pa.RecordBatch:
    return pa.record_batch({"content": [pickle.dumps(value)]})


def _index_unused_documents(
    shards: pa.RecordBatch, used_bitmap: np.ndarray, corpus: Corpus
) -> tuple[np.ndarray, Bm25Index]:
    """Return the documents not marked in `used_bitmap` and a BM25 index over them."""
    flat = pa.record_batch({name: shards[name].flatten() for name in _SCORING_FIELDS})
    doc_numbers = flat["number"].to_numpy()
    is_unused = used_bitmap[doc_numbers >> 3] >> (doc_numbers & 7) & 1 == 0
    flat, shard_indices = (
        flat.filter(is_unused),
        pc.list_parent_indices(shards["number"]).to_numpy()[is_unused],
    )
    documents = np.empty(len(flat), _DOCUMENT_DTYPE)
    for name in Document._fields:
        documents[name] = flat[name].to_numpy()
    n_terms = flat["n_terms"].to_numpy()
    offsets = lengths_to_offsets(np.bincount(shard_indices, minlength=1))

    def unpack_postings(name: str) -> np.ndarray:
        cells = flat[name].to_numpy(False)
        shard_slices = map(slice, offsets[:-1], offsets[1:])
        return np.concatenate(
            [
                _unpack_uints(b"".join(cells[span]), n_terms[span].sum())
                for span in shard_slices
            ]
        )

    lengths = flat["length"].to_numpy()
    terms = unpack_postings("terms")
    counts = unpack_postings("counts")
    return documents, Bm25Index.part_of(corpus, lengths, n_terms, terms, counts)


def _top_k_matches(depths: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    """Return the top `depths` matches per query, ordered by descending score, then ascending key."""
    matches = np.concatenate(parts)
    # Sorting on all three columns is slow, so only do it for tied scores.
    order = np.argsort(-matches["score"])
    query_ids = matches["query"].astype(np.min_scalar_type(len(depths)))
    order = order[np.argsort(query_ids[order], kind="stable")]
    query_ids = query_ids[order]
    scores = matches["score"][order]
    is_tied = np.zeros(len(order), bool)
    is_tied[1:] = scores[1:] == scores[:-1]
    tied = np.flatnonzero(is_tied | np.roll(is_tied, -1))
    order[tied] = order[tied][
        np.lexsort((matches["key"][order[tied]], -scores[tied], query_ids[tied]))
    ]
    ranks = (
        np.arange(len(query_ids))
        - lengths_to_offsets(np.bincount(query_ids))[query_ids]
    )
    return matches.take(order[ranks < depths[query_ids]])


def _search(
    batches: Iterable[pa.RecordBatch],
    queries: Queries,
    corpus: Corpus,
    depths: np.ndarray,
    used_bitmap: np.ndarray,
) -> np.ndarray:
    """Return the top-k matches per query, pruning with the k-th best score found so far."""
    parts = [np.empty(0, _MATCH_DTYPE)]
    n_buffered = 0
    min_scores = np.zeros(queries.size)
    for shards in batches:
        documents, index = _index_unused_documents(shards, used_bitmap, corpus)
        for doc_indices, query_ids, scores in index.matches(queries, min_scores):
            matches = np.empty(len(query_ids), _MATCH_DTYPE)
            matches[list(Document._fields)] = documents.take(doc_indices)
            matches["query"], matches["score"] = query_ids, scores
            parts.append(matches)
            n_buffered += len(matches)
            if n_buffered > depths.sum():
                top_matches = _top_k_matches(depths, *parts)
                counts = np.bincount(top_matches["query"], minlength=queries.size)
                min_scores[counts == depths] = top_matches["score"][
                    np.cumsum(counts)[counts == depths] - 1
                ]
                parts, n_buffered = [top_matches], 0
    return _top_k_matches(depths, *parts)


class CorpusIndex:
    """Sharded BM25 index built from `SHARD_SCHEMA` rows. `used` flags used documents by number."""

    def __init__(self, shards_df: DataFrame):
        self.spark = shards_df.sparkSession
        self.folder = None
        self.fetched = self.fetched_terms = None
        hashes = transform("terms", lambda term: xxhash64(term))
        hashed_df = self._store(shards_df.withColumn("terms", hashes))
        stats = hashed_df.select(
            "shard", size("keys"), "n_bytes", "n_words", "n_tokens", "n_terms"
        )
        shard_ids, *stats = np.array(stats.collect(), np.int64).reshape(-1, 6).T
        self.size, self.n_bytes, n_words, self.n_tokens, n_terms = (
            int(values.sum()) for values in stats
        )
        shard_offsets = dict(
            zip(shard_ids.tolist(), lengths_to_offsets(stats[0]).tolist())
        )
        self.used = np.zeros(self.size, bool)
        self.unused_tokens = self.held_tokens = self.n_tokens
        self.mean_length = n_words / max(self.size, 1)
        n_buckets = n_terms // TERMS_PER_BUCKET + 1

        def build_forward_index(shard: pa.Table, freq_table: pa.Table) -> pa.Table:
            bucket_order = np.argsort(
                shard["buckets"][0].values.to_numpy(), kind="stable"
            )
            (term_ids, doc_freqs), freq_table = np.empty(
                (2, len(bucket_order)), np.int64
            ), freq_table.sort_by("bucket")
            term_ids[bucket_order] = pc.list_flatten(freq_table["terms"]).to_numpy()
            doc_freqs[bucket_order] = pc.list_flatten(freq_table["spread"]).to_numpy()
            index = pickle.loads(zlib.decompress(shard["postings"][0].as_py()))
            # Drop terms that occur in only one document, since they cannot match a neighbour.
            is_shared = doc_freqs[index.term] > 1
            term_indices = index.term[is_shared]
            terms_per_doc = segment_sums(is_shared, index.n_terms).astype(np.int64)
            fields = {
                "key": shard["keys"][0].values,
                "number": shard_offsets[shard["shard"][0].as_py()]
                + np.arange(len(terms_per_doc)),
                "tokens": shard["tokens"][0].values,
                "length": index.lengths,
                "n_terms": terms_per_doc,
                "terms": _pack_uints(term_ids[term_indices], terms_per_doc),
                "counts": _pack_uints(index.counts[is_shared], terms_per_doc),
                "spread": _pack_uints(doc_freqs[term_indices], terms_per_doc),
            }
            return pa.table(
                {
                    "content": _to_single_row_array(
                        pa.record_batch(fields).to_struct_array()
                    )
                }
            )

        # Hashes do not compress, and the postings only need each term's bucket id.
        term_buckets = transform(
            "terms", lambda term: pmod(term, n_buckets).cast("int")
        )
        postings_df = hashed_df.select(
            "shard", "keys", "tokens", term_buckets.alias("buckets"), "postings"
        )
        cogrouped = postings_df.groupBy("shard").cogroup(
            _compute_doc_frequencies(hashed_df, n_buckets).groupBy("shard")
        )
        self.tasks = max(
            self.spark.sparkContext.defaultParallelism,
            len(shard_ids) // SHARDS_PER_TASK,
        )
        with overridden(self.spark, _SMALL_BATCH_CONF):
            self.shards = self._store(
                cogrouped.applyInArrow(build_forward_index, _INDEX_SCHEMA)
            )

    def _store(self, shards_df: DataFrame) -> DataFrame:
        """Replace the stored shards, writing one file per shard so scans load one at a time."""
        path = f"{create_scratch_dir(self.spark)}/shards"
        shards_df.write.option("maxRecordsPerFile", 1).parquet(path)
        self.close()
        self.folder = path
        return self.spark.read.schema(shards_df.schema).parquet(path)

    def _documents(self) -> DataFrame:
        return self.shards.selectExpr("inline(content)")

    def _postings(self) -> DataFrame:
        return self.shards.selectExpr(
            *(f"content.{name}" for name in _SCORING_FIELDS)
        ).coalesce(self.tasks)

    def _terms(self, documents_df: DataFrame) -> dict[int, Row]:
        terms_df = documents_df.selectExpr(
            "number", "n_terms", "terms", "spread"
        ).coalesce(self.tasks)
        return {row.number: row for row in terms_df.collect()}

    def fetch(self) -> None:
        """Collect a small index to the driver for local search, saving two Spark jobs per search."""
        self.fetched = self._postings().toArrow().combine_chunks().to_batches()
        self.fetched_terms = self._terms(self._documents())

    def close(self) -> None:
        """Delete the most recently written index files."""
        if self.folder:
            storage.remove(self.spark, self.folder)

    def first_documents(self, count: int) -> list[Document]:
        """Return the `count` documents with the smallest keys."""
        documents_df = self._documents().select(*Document._fields).coalesce(FAN_IN)
        return list(
            map(Document._make, documents_df.orderBy("key").limit(count).collect())
        )

    def _queries(self, seeds: Sequence[Document]) -> tuple[Queries, Corpus]:
        """Return queries built from each seed's terms, with corpus statistics for those terms."""
        doc_numbers = [seed.number for seed in seeds]
        is_seed = f"number IN ({', '.join(map(str, doc_numbers))})"
        rows_by_number = self.fetched_terms or self._terms(
            self._documents().filter(is_seed)
        )
        rows = [rows_by_number[number] for number in doc_numbers]
        terms, doc_freqs = (
            [_unpack_uints(row[name], row.n_terms).astype(np.int64) for row in rows]
            for name in ("terms", "spread")
        )
        queries = Queries(terms)
        first_indices = pc.index_in(
            queries.terms, pa.array(np.concatenate(terms))
        ).to_numpy()
        doc_freqs = np.concatenate(doc_freqs)[first_indices]
        return queries, Corpus(self.size, self.mean_length, queries.terms, doc_freqs)

    def _search_all(
        self, queries: Queries, corpus: Corpus, depths: np.ndarray
    ) -> np.ndarray:
        search_args = queries, corpus, depths, np.packbits(self.used, bitorder="little")
        if self.fetched is not None:
            return _search(self.fetched, *search_args)
        broadcast_args = self.spark.sparkContext.broadcast(search_args)
        n_tasks = self.tasks
        merge = partial(_top_k_matches, depths)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _to_pickled_batch(_search(batches, *broadcast_args.value))

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = (
                cell.as_buffer() for batch in batches for cell in batch["content"]
            )
            yield _to_pickled_batch(
                reduce(merge, map(pickle.loads, buffers), np.empty(0, _MATCH_DTYPE))
            )

        try:
            results_df = self._postings().mapInArrow(search_partition, _PICKLED_SCHEMA)
            while n_tasks > FAN_IN:
                n_tasks = -(-n_tasks // FAN_IN)
                results_df = results_df.repartition(n_tasks).mapInArrow(
                    merge_partition, _PICKLED_SCHEMA
                )
            with overridden(self.spark, _SEARCH_BATCH_CONF):
                return reduce(
                    merge, (pickle.loads(row.content) for row in results_df.collect())
                )
        finally:
            broadcast_args.destroy()

    def best_unused(
        self, seeds: Sequence[Document], depths: np.ndarray
    ) -> list[Iterator[Document]]:
        """Return each seed's top `depths` unused neighbours in rank order, breaking ties by key."""
        top_matches = self._search_all(*self._queries(seeds), depths)
        split_indices = np.searchsorted(top_matches["query"], np.arange(1, len(seeds)))
        matches_by_seed = np.split(top_matches[list(Document._fields)], split_indices)
        return [map(Document._make, matches.tolist()) for matches in matches_by_seed]

    def take(self, document: Document) -> None:
        """Mark the document as used, excluding it from subsequent searches."""
        self.used[document.number] = True
        self.unused_tokens -= document.tokens

    def shed_used(self, seeds: Sequence[Document]) -> None:
        """Drop used documents other than `seeds` once `COMPACTION_THRESHOLD` is reached."""
        remaining_tokens = self.unused_tokens + sum(seed.tokens for seed in seeds)
        if (
            self.fetched is None
            and remaining_tokens <= COMPACTION_THRESHOLD * self.held_tokens
        ):
            drop_mask = self.used.copy()
            drop_mask[[seed.number for seed in seeds]] = False
            drop_bitmap = lit(np.packbits(drop_mask, bitorder="little").tobytes())

            def should_keep(document: Column) -> Column:
                doc_number = document["number"]
                byte = substring(
                    drop_bitmap, (shiftright(doc_number, 3) + 1).cast("int"), 1
                )
                return (
                    bit_get(conv(F.hex(byte), 16, 10).cast("int"), doc_number % 8) == 0
                )

            compacted_df = self.shards.select(
                F.filter("content", should_keep).alias("content")
            )
            self.shards = self._store(compacted_df.filter(size("content") > 0))
            self.held_tokens = remaining_tokens
