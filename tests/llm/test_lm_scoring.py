import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm import gru
from spokewise.llm.lm_scoring import (
    _hash_oov_class,
    score_documents,
    train_language_model,
)
from spokewise.llm.queries import language_model_scores
from spokewise.llm.queries_sql import UNIGRAM_SCORES
from tests.compare import sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose


def random_network(hidden=6):
    num_params = len(gru.Network(hidden).flat)
    return gru.Network(hidden, np.random.default_rng(0).normal(0, 0.5, num_params))


def reference_log_likelihood(network, symbols):
    """Compute the log-likelihood token by token using the standard GRU equations."""
    state, total = np.zeros(network.hidden), 0.0
    for prev_symbol, target in zip([gru.END, *symbols], symbols):
        state = state * (prev_symbol != gru.END)
        x_proj = np.split(
            network.from_input @ network.embedding[prev_symbol]
            + network.gate_bias[:, 0],
            3,
        )
        h_proj = np.split(network.from_state @ state, 3)
        reset, update = (1 / (1 + np.exp(-x_proj[i] - h_proj[i])) for i in range(2))
        state = update * state + (1 - update) * np.tanh(x_proj[2] + reset * h_proj[2])
        class_id = gru.SYMBOL_TO_CLASS[target]
        logits = network.to_class @ state + network.class_bias[:, 0]
        total += logits[class_id] - np.logaddexp.reduce(logits)
        if target < gru.NUM_WORDS:
            logits = (
                network.to_word[class_id] @ state + network.word_bias[class_id, :, 0]
            )
            total += logits[target % gru.WORDS_PER_CLASS] - np.logaddexp.reduce(logits)
    return total


def random_texts(lengths):
    rng = np.random.default_rng(1)
    return [
        np.append(rng.integers(1, gru.NUM_SYMBOLS, n - 1), gru.END) for n in lengths
    ]


def test_hidden_state_carries_across_windows(monkeypatch):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 16)
    network = random_network()
    lengths = np.array([3, 1, 200, 17, 17])
    texts = random_texts(lengths)
    expected = [reference_log_likelihood(network, text) for text in texts]
    assert network.log_likelihoods(np.concatenate(texts), lengths) == pytest.approx(
        expected, 1e-5
    )


def test_gradients_match_finite_differences():
    network = random_network()
    sequences = [
        np.concatenate(random_texts(lengths)) for lengths in ([4, 8], [12], [9, 3])
    ]
    targets = np.array(sequences).T
    state = np.zeros((network.hidden, 3), np.float32)
    gradient, _ = network.backpropagate(np.roll(targets, 1, axis=0), targets, state)

    def loss(weights):
        perturbed = gru.Network(network.hidden, weights)
        return (
            -sum(reference_log_likelihood(perturbed, seq) for seq in sequences)
            / targets.size
        )

    for name in set(vars(network)) - {"hidden", "flat"}:
        delta = gru.Network(network.hidden)
        param = getattr(delta, name)
        param[:] = np.random.default_rng(2).normal(0, 1e-3, param.shape)
        finite_diff = (
            loss(network.flat + delta.flat) - loss(network.flat - delta.flat)
        ) / 2
        assert gradient.flat @ delta.flat == pytest.approx(finite_diff, rel=0.01), name


def test_score_combines_network_likelihood_with_oov_in_class_probabilities(spark):
    texts = [random_prose(seed, 900, "abcde") for seed in range(8)]
    model = train_language_model(documents(spark, texts), hidden=8, head_words=1100)
    counts = Counter(" ".join(texts).split())
    vocab = {
        word: i
        for i, word in enumerate(model.head["word"].to_pylist()[: gru.NUM_WORDS - 1], 1)
    }
    words = [*random_prose(99, 300, "abcde").split(), "unheard-of"]
    distinct_words = list({*counts, *words})
    classes = dict(zip(distinct_words, _hash_oov_class(pa.array(distinct_words))))
    class_totals = np.full(gru.NUM_OOV_CLASSES, 0.1)
    for word in counts.keys() - vocab.keys():
        class_totals[classes[word]] += counts[word] + 0.1

    symbols = [vocab.get(word, gru.NUM_WORDS + classes[word]) for word in words]
    oov_probs = [
        (counts[word] + 0.1) / class_totals[classes[word]]
        for word in words
        if word not in vocab
    ]
    expected = (
        reference_log_likelihood(model.network, [*symbols, gru.END])
        + np.log(oov_probs).sum()
    )
    scored = score_documents(documents(spark, [" ".join(words)]), model).first()
    assert scored.score == pytest.approx(expected / math.log(10), 1e-5)


def test_model_learns_word_order(spark):
    model = train_language_model(
        documents(spark, ["one two three four five " * 20] * 60)
    )
    test_texts = ["one two three four five " * 4, "five four three two one " * 4]
    forward, reverse = (
        score_documents(documents(spark, test_texts), model).orderBy("doc_id").collect()
    )
    assert forward.base_score == pytest.approx(reverse.base_score)
    assert forward.score > forward.base_score + 5 and reverse.score < reverse.base_score


def test_unigram_baseline_matches_duckdb_and_model_beats_it_on_held_out_docs(
    spark, sample_dir, sample
):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    held_out = [
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    connection.register("held_out_ids", pa.table({"doc_id": held_out}))
    expected = sorted(connection.sql(UNIGRAM_SCORES).fetchall())
    scored = sorted(language_model_scores(spark, sample_dir).collect())
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert [row.base_score for row in scored] == pytest.approx(
        [row[5] for row in expected], 1e-9
    )
    beats_baseline = [row.score > row.base_score for row in scored if row.held_out]
    assert np.mean(beats_baseline) > 0.8


def test_handles_edge_case_rows(odd_docs, no_docs):
    scored = score_documents(
        odd_docs, train_language_model(odd_docs, hidden=4)
    ).collect()
    token_counts = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.n_known) for row in scored) == Counter(token_counts)
    assert {row.train_tokens for row in scored} == {sum(n for _, n in token_counts)}
    assert all(-math.inf < row.score < 0 for row in scored)
    untrained_model = train_language_model(no_docs, hidden=4)
    assert set(
        sorted_rows(
            score_documents(odd_docs, untrained_model), "n_known", "train_tokens"
        )
    ) == {(0, 0)}
    assert score_documents(no_docs, untrained_model).count() == 0
