"""Language identification with one unigram model per language over a fixed vocabulary.

Each model assigns a probability to every piece of a public byte-level vocabulary. The likelihood of
a text is the product of its piece probabilities, summed over all segmentations, so no language is
penalized by a segmentation tuned for another. Texts are lowercased and pieces do not span words.
The likelihood therefore factorizes over words, and each distinct word is scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from spokewise.llm.batches import (
    dictionary_encode_words,
    split_words,
    segment_sums,
    iter_text_chunks,
    read_vocabulary_file,
)
from spokewise.llm.lattice import Lattice, PieceTrie
from spokewise.llm.rows import column, row_field, unwrap_rows
from spokewise.operators.shaping import with_pushdown_barrier
from spokewise.session import materialize, ship_package

UNDETERMINED = "und"
DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SMOOTHING = 0.05
# Caps the size of the model, which every task holds in memory: one float per language and piece.
MAX_LANGUAGES = 256
CHUNK_BYTES = 12 << 20


def _uniform_log_probs(n_languages: int, trie: PieceTrie) -> np.ndarray:
    return np.full((n_languages, trie.size), -np.log(trie.size), np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """Unigram models. Row i of `piece_logs` holds language i's natural log piece probabilities."""

    trie: PieceTrie
    languages: tuple[str, ...]
    piece_logs: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its posterior under a uniform prior.

        A uniform background model represents all languages not seen in training, so a text in an
        unseen language gets a probability near 0.
        """
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        models = np.vstack([self.piece_logs, _uniform_log_probs(1, self.trie)])
        words, word_ids, n_words = dictionary_encode_words(pc.utf8_lower(texts))
        word_log_probs = np.empty((len(models), len(words)), np.float32)
        for span, lattice in Lattice.parts(self.trie, words):
            word_log_probs[:, span] = lattice.log_likelihoods(models)
        log_probs = np.array(
            [segment_sums(row[word_ids], n_words) for row in word_log_probs]
        )
        scores = np.exp(
            log_probs[:-1].max(axis=0) - np.logaddexp.reduce(log_probs, axis=0)
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        best_idx = np.where(
            has_letter, log_probs[:-1].argmax(axis=0), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            scores * has_letter,
        )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int, seed: int
) -> DataFrame:
    """Sample up to `limit` texts per `language` index, prefiltering by hash before any shuffle."""
    language_idx = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    sample_key = pmod(xxhash64(lit(seed), "id", "text"), lit(1 << 53)) / (1 << 53)
    fraction = get(
        lit([1.25 * limit / n for n in doc_counts.values()]), col("language")
    )
    keyed = labelled.select(
        language_idx.alias("language"), sample_key.alias("draw"), "text"
    )
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked = (
        keyed.filter(col("draw") < fraction).distinct().withColumn("place", row_number)
    )
    return (
        ranked.filter(col("place") <= limit)
        .repartition("draw")
        .select("language", "text")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        words, n_words = split_words(pc.utf8_lower(chunk["text"]))
        pairs = pa.table(
            {"language": np.repeat(chunk["language"], n_words), "word": words}
        )
        grouped = pairs.group_by(["language", "word"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).select(
            ["language", "word", "count_all"]
        )
        yield from counts.rename_columns(["language", "word", "count"]).to_batches()


def _run_em_step(
    word_counts: DataFrame, profiles: LanguageProfiles
) -> LanguageProfiles:
    """Run one expectation-maximization (EM) iteration and return the updated profiles."""
    profiles_bc = word_counts.sparkSession.sparkContext.broadcast(profiles)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = profiles_bc.value.trie
        log_probs = profiles_bc.value.piece_logs
        piece_counts = np.zeros(log_probs.shape)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                for span, lattice in Lattice.parts(trie, language_batch["word"]):
                    counts = language_batch["count"].to_numpy()[span]
                    piece_counts[language] += lattice.expected_counts(
                        log_probs[language], counts
                    )
        nonzero_idx = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": piece_counts.flat[nonzero_idx]}
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "cell long, uses double")
    summed = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    profiles_bc.destroy()
    piece_counts = np.zeros(profiles.piece_logs.shape)
    piece_counts.flat[summed["cell"].to_numpy()] = summed["uses"].to_numpy()
    # Scale smoothing by each language's total so unseen pieces are equally likely in all languages.
    totals = np.maximum(piece_counts.sum(axis=1, keepdims=True), 1)
    piece_counts += SMOOTHING * totals / totals.mean()
    probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    # Tie digit and punctuation probabilities across languages. Otherwise a table or a run of "!!"
    # would be classified as whichever language happened to have one in its sample.
    is_tied = profiles.trie.is_letterless
    probs[:, is_tied] = probs[:, is_tied].mean(axis=0)
    remaining_mass = 1 - probs[0, is_tied].sum()
    probs[:, ~is_tied] *= remaining_mass / probs[:, ~is_tied].sum(axis=1, keepdims=True)
    return LanguageProfiles(
        profiles.trie, profiles.languages, np.log(probs).astype(np.float32)
    )


def learn_languages(
    docs: DataFrame,
    docs_per_language: int = 2000,
    iterations: int = 3,
    vocabulary_path: str | None = None,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
) -> LanguageProfiles:
    """Fit language profiles on a seeded sample of up to `docs_per_language` full texts each.

    The vocabulary is a byte-level rank file, by default a multilingual one in `$TOKENIZER_DIR`.
    Ids are used only for sampling. Rows with a null language are ignored, and exact duplicate rows
    count once. If there are no labelled rows, the profiles contain no languages.
    """
    ship_package(docs.sparkSession)
    trie = PieceTrie.from_ranks(
        read_vocabulary_file(vocabulary_path, DEFAULT_VOCABULARY_FILE)
    )
    labelled = docs.select(
        column(id_col).alias("id"),
        column(lang_col).cast("string").alias("lang"),
        make_valid_utf8(column(text_col)).alias("text"),
    ).filter("lang IS NOT NULL")
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")

    profiles = LanguageProfiles(
        trie, tuple(doc_counts), _uniform_log_probs(len(doc_counts), trie)
    )
    if not doc_counts:
        return profiles
    sample = _sample_per_language(labelled, doc_counts, docs_per_language, seed)
    counts = sample.mapInArrow(_count_words, "language int, word string, count long")
    word_counts = materialize(
        counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        profiles = _run_em_step(word_counts, profiles)
    return profiles


def _predict_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str
) -> DataFrame:
    ship_package(docs.sparkSession)
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        predictions = (profiles_bc.value.predict(chunk["text"]) for chunk in chunks)
        names = ["lang_pred", "score"]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(pred, names) for pred in predictions]
        )

    rows = docs.select(struct(*map(column, docs.columns)).alias("row"))
    prediction = predict_language(make_valid_utf8(row_field(text_col)))
    return with_pushdown_barrier(rows, found=prediction).select("row", "found.*")


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only the full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` has
    no languages. Ties are broken by language name. Duplicate rows are preserved, existing
    `lang_pred` and `score` columns are overwritten, and empty input produces empty output.
    """
    return unwrap_rows(
        _predict_languages(docs, profiles, text_col), "lang_pred", "score"
    )


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.65,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep rows that score at least `min_score` for a trained language, without a shuffle.

    The result has the input columns, with the predicted language in `lang_col`. If `profiles` has
    no languages, texts cannot be scored, so only those without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(column(text_col).rlike(r"\p{L}"))
    is_confident = (col("score") >= min_score) & (col("lang_pred") != UNDETERMINED)
    filtered = _predict_languages(docs, profiles, text_col).filter(is_confident)
    output_cols = {name: row_field(name) for name in docs.columns} | {
        lang_col: col("lang_pred")
    }
    return filtered.select(*(expr.alias(name) for name, expr in output_cols.items()))
