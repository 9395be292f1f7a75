"""Document scoring with a recurrent language model trained on the corpus.

Texts are tokenized into ASCII-lowercased words plus an end-of-text token. The network predicts a
shortlist of the most frequent words directly. All other words are hashed by suffix into
out-of-vocabulary (OOV) classes: the network predicts the class, whose probability is split among
its words by smoothed count. Each OOV class also reserves probability mass for unseen words, so the
probabilities sum to 1 for a vocabulary of any size.

Counting and training use all training text. Each task trains a replica of the network on its
partition, and the replicas are averaged after each phase. Only a size-limited head vocabulary of
frequent words is broadcast; counts for the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    log10,
    octet_length,
    pmod,
    xxhash64,
)

from spokewise.llm import gru
from spokewise.llm.batches import (
    split_words,
    lengths_to_offsets,
    segment_sums,
    iter_text_chunks,
)
from spokewise.llm.rows import column, row_field, wrap_with_key
from spokewise.session import materialize, ship_package

SMOOTHING = 0.1
HEAD_VOCAB_SIZE = 1 << 18
MAX_HEAD_WORD_BYTES = 48
# (Share of documents in 64ths, learning rate) per phase. The early phases are short because
# averaging replicas only helps once they have converged on the same features.
TRAINING_PHASES = ((1, 0.02), (7, 0.02), (56, 0.01))
TRAINING_CHUNK_BYTES = 3 << 20
CHUNK_BYTES = 8 << 20
WEIGHTS_PER_ROW = 128


def _tokenize(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(chunk["text"]))


def _hash_oov_class(words: pa.Array) -> np.ndarray:
    """Assign each word to an OOV class by hashing its last two bytes."""
    if not len(words):
        return np.empty(0, np.int32)
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(
        words.buffers()[1], np.int64, len(words) + 1, words.offset * 8
    )
    data = np.frombuffer(words.buffers()[2], np.uint8)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (prev_byte * np.int32(13) + last_byte) % gru.NUM_OOV_CLASSES


def _places(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def _encode_symbols(
    words: pa.Array, vocab_idx: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Encode concatenated texts as network symbols, given each word's head vocabulary index."""
    in_shortlist = (vocab_idx >= 0) & (vocab_idx < gru.NUM_WORDS - 1)
    symbols = np.where(
        in_shortlist, vocab_idx + 1, gru.NUM_WORDS + _hash_oov_class(words)
    )
    return np.insert(symbols, np.cumsum(n_words), gru.END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, with all training word `counts` and the most frequent words in `head`."""

    network: gru.Network
    counts: DataFrame
    head: pa.Table
    open_masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each `word` with its `count` and `open_class`. End-of-text is the empty string."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            words, counts = pc.value_counts(_tokenize(chunk)[0]).flatten()
            columns = {
                "word": pa.concat_arrays([words, pa.array([""], words.type)]),
                "open_class": np.append(_hash_oov_class(words), np.int32(-1)),
                "count": np.append(counts, chunk.num_rows),
            }
            yield pa.record_batch(columns)

    partial = texts.select("text").mapInArrow(
        count_partition, "word string, open_class int, count long"
    )
    return materialize(
        partial.groupBy("word", "open_class").agg(F.sum("count").alias("count"))
    )


def _select_head_vocab(counts: DataFrame, max_size: int) -> pa.Table:
    """Return up to `max_size` of the most frequent short words, by descending count.

    Words tied at the cutoff count are all excluded if they do not all fit.
    """
    short_words = counts.filter(octet_length("word").between(1, MAX_HEAD_WORD_BYTES))
    histogram = short_words.groupBy("count").agg(count("*").alias("words"))
    histogram = histogram.orderBy(desc("count")).limit(max_size + 1).toArrow()
    excluded = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_size
    ]
    head_vocab = short_words.filter(
        col("count") > int(excluded.max(initial=0))
    ).toArrow()
    return head_vocab.sort_by([("count", "descending"), ("word", "ascending")])


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for row, values in zip(
            batch["row"].to_pylist(), batch["values"].to_numpy(False)
        ):
            sums[row] = sums.get(row, 0) + values
    if sums:
        yield pa.record_batch({"row": list(sums), "values": list(sums.values())})


def _train_phase(
    texts: DataFrame,
    network: gru.Network,
    shortlist: pa.Array,
    window: int,
    learning_rate: float,
) -> gru.Network:
    """Train one replica per partition and return their average, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(network, window, learning_rate)
        for chunk in iter_text_chunks(batches, TRAINING_CHUNK_BYTES):
            words, n_words = _tokenize(chunk)
            trainer.learn(_encode_symbols(words, _places(words, shortlist), n_words))
        if trainer.symbols_seen:
            weighted = (
                np.append(trainer.network.flat.astype(np.float64), 1)
                * trainer.symbols_seen
            )
            rows = np.split(
                weighted, range(WEIGHTS_PER_ROW, len(weighted), WEIGHTS_PER_ROW)
            )
            yield pa.record_batch({"row": np.arange(len(rows)), "values": rows})

    schema = "row long, values array<double>"
    replicas = texts.select("text").mapInArrow(train_partition, schema)
    summed = replicas.repartition("row").mapInArrow(_sum_rows, schema).toArrow()
    sums = pc.list_flatten(summed.sort_by("row")["values"]).to_numpy()
    return gru.Network(network.hidden, sums[:-1] / sums[-1]) if len(sums) else network


def train_language_model(
    docs: DataFrame,
    hidden: int = 32,
    window: int = 16,
    head_words: int = HEAD_VOCAB_SIZE,
    seed: int = 0,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> LanguageModel:
    """Count all tokens in `docs` and train for one epoch, backpropagating over `window` tokens.

    Null texts are treated as empty, and rows are not deduplicated. The trained weights depend
    slightly on the input partitioning; the counts do not.
    """
    bucket = pmod(
        xxhash64(lit(seed), column(id_col)), lit(sum(n for n, _ in TRAINING_PHASES))
    )
    texts = docs.select(bucket.alias("phase"), column(text_col).alias("text"))
    ship_package(docs.sparkSession)
    counts = _count_words(texts)
    head_vocab = _select_head_vocab(counts, head_words)
    shortlist = head_vocab[: gru.NUM_WORDS - 1]

    class_stats = counts.groupBy("open_class").agg(F.sum("count"), count("*")).collect()
    priors, n_docs = np.zeros(gru.NUM_SYMBOLS), 0
    for oov_class, n_tokens, n_distinct in class_stats:
        if oov_class < 0:
            n_docs = n_tokens
        else:
            priors[gru.NUM_WORDS + oov_class] = n_tokens + SMOOTHING * n_distinct
    priors[gru.END] = n_docs + SMOOTHING
    priors[1 : len(shortlist) + 1] = smoothed = (
        shortlist["count"].to_numpy() + SMOOTHING
    )
    shortlist_mass = np.bincount(
        shortlist["open_class"].to_numpy(), smoothed, gru.NUM_OOV_CLASSES
    )
    priors[gru.NUM_WORDS :] += SMOOTHING - shortlist_mass

    network = gru.Network.untrained(hidden, priors, seed)
    first_bucket = 0
    for n_buckets, learning_rate in TRAINING_PHASES:
        phase_texts = texts.filter(
            col("phase").between(first_bucket, first_bucket + n_buckets - 1)
        )
        network = _train_phase(
            phase_texts,
            network,
            shortlist["word"].combine_chunks(),
            window,
            learning_rate,
        )
        first_bucket += n_buckets
    n_tokens, n_distinct = (sum(row[i] for row in class_stats) for i in (1, 2))
    return LanguageModel(
        network,
        counts,
        head_vocab,
        priors[gru.NUM_WORDS :],
        n_docs,
        n_tokens,
        n_distinct,
    )


def _score_with_head_vocab(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores, omitting the counts of `rare` words outside the head vocabulary."""
    head_vocab = model.head["word"].combine_chunks(), np.log10(
        model.head["count"].to_numpy() + SMOOTHING
    )
    model_bc = texts.sparkSession.sparkContext.broadcast((model.network, *head_vocab))
    end_log_count = math.log10(model.documents + SMOOTHING)
    log_normalizers = np.append(np.zeros(gru.NUM_WORDS), np.log10(model.open_masses))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, head_words, head_log_counts = model_bc.value
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            words, n_words = _tokenize(chunk)
            vocab_idx = _places(words, head_words)
            symbols = _encode_symbols(words, vocab_idx, n_words)
            is_rare = vocab_idx < 0
            log_counts = np.append(head_log_counts, 0)[vocab_idx]
            network_scores = network.log_likelihoods(symbols, n_words + 1) / math.log(
                10
            )
            in_class_scores = segment_sums(
                log_counts * (vocab_idx >= gru.NUM_WORDS - 1), n_words
            )
            in_class_scores -= segment_sums(log_normalizers[symbols], n_words + 1)
            rare_offsets = lengths_to_offsets(segment_sums(is_rare, n_words)).astype(
                np.int32
            )
            columns = {
                "key": chunk["key"],
                "n_tokens": n_words + 1,
                "count_logs": segment_sums(log_counts, n_words) + end_log_count,
                "score": network_scores + in_class_scores,
                "rare": pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare)),
            }
            yield pa.record_batch(columns)

    schema = (
        "key long, n_tokens long, count_logs double, score double, rare array<string>"
    )
    return materialize(texts.mapInArrow(score_partition, schema))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the log10 probability of each row's full text under `model` as `score`.

    The result also has `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (the log10 probability under a smoothed unigram model) and the model's `perplexity`.

    Null, empty and blank texts consist of just the end-of-text token. The hidden state carries
    through texts of any length, and identical texts get the same score up to rounding. Each input
    row produces one output row, including duplicates and null ids. No other column is read or kept.
    Empty input produces empty output, and a model trained on it treats every token as unknown.
    """
    ship_package(docs.sparkSession)
    rows = wrap_with_key(docs.select(column(id_col), column(text_col)), id_col)
    partial_scores = _score_with_head_vocab(
        rows.select("key", row_field(text_col).alias("text")), model
    )
    log_count = log10(coalesce("count", lit(0)) + SMOOTHING)
    rare_word_stats = (
        partial_scores.select("key", explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("key")
        .agg(
            F.sum(log_count).alias("rare_logs"),
            count_if(isnull("count")).alias("unknown"),
        )
    )

    def add_rare_log_counts(col_name: str) -> Column:
        return col(col_name) + coalesce("rare_logs", lit(0.0))

    n_tokens = col("n_tokens")
    n_unknown = coalesce("unknown", lit(0)) + int(not model.documents)
    log_normalizer = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return (
        rows.join(partial_scores, "key")
        .join(rare_word_stats, "key", "left")
        .select(
            row_field(id_col).alias(id_col),
            "n_tokens",
            (n_tokens - n_unknown).alias("n_known"),
            lit(model.tokens).cast("long").alias("train_tokens"),
            (add_rare_log_counts("count_logs") - n_tokens * log_normalizer).alias(
                "base_score"
            ),
            add_rare_log_counts("score").alias("score"),
            F.pow(lit(10.0), -add_rare_log_counts("score") / n_tokens).alias(
                "perplexity"
            ),
        )
    )
