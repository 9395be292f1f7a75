import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    learn_languages,
)
from spokewise.llm.lattice import Lattice, PieceTrie
from spokewise.llm.queries import document_languages
from tests.compare import sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"aba",
    b"ba",
    b" abab",
    b"bb",
]
WORDS = ["abab", "a", "babba", "é", "ababab"]


def segmentations(remaining: bytes):
    if not remaining:
        yield []
    for index, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [index, *tail] for tail in segmentations(remaining[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    models = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2))
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    word_paths = [list(segmentations(f" {word}".encode())) for word in WORDS]
    log_probs = [
        [np.logaddexp.reduce([m[path].sum() for path in paths]) for paths in word_paths]
        for m in models
    ]
    assert lattice.log_likelihoods(models) == pytest.approx(np.array(log_probs))

    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for paths, log_prob, count in zip(word_paths, log_probs[0], counts):
        for path in paths:
            np.add.at(expected, path, count * np.exp(models[0][path].sum() - log_prob))
    assert lattice.expected_counts(models[0], counts) == pytest.approx(expected)


def test_scores_full_text_and_breaks_ties_by_language_name(spark):
    texts = [
        random_prose(1, 300),
        random_prose(1, 300),
        random_prose(2, 300, "абвгдежз"),
    ]
    profiles = learn_languages(
        documents(spark, texts, langs=["twin", "latin", "cyrillic"])
    )
    test_df = documents(
        spark,
        [
            random_prose(3, 2000) + " " + random_prose(4, 9000, "абвгдежз"),
            random_prose(5, 20),
        ],
    )
    mostly_cyrillic, tied = (
        identify_languages(test_df, profiles).orderBy("doc_id").collect()
    )
    assert (mostly_cyrillic.lang_pred, mostly_cyrillic.score) == ("cyrillic", 1)
    assert (tied.lang_pred, tied.score) == ("latin", pytest.approx(0.5))
    assert sorted_rows(
        filter_by_language_score(test_df, profiles), "doc_id", "lang"
    ) == [(0, "cyrillic")]


def test_filters_out_text_in_unseen_language(spark):
    profiles = learn_languages(
        documents(spark, [random_prose(1, 5000)], langs=["latin"])
    )
    test_df = documents(spark, [random_prose(2, 50), random_prose(3, 50, "абвгдежз")])
    known, unseen = identify_languages(test_df, profiles).orderBy("doc_id").collect()
    assert known.score > 0.99 and unseen.score < 0.01
    assert sorted_rows(filter_by_language_score(test_df, profiles), "doc_id") == [(0,)]


def test_training_respects_docs_per_language_limit(spark):
    docs = documents(
        spark, [f"{letter} " * 50 for letter in "bcdfghjklmnp"], langs=["x"] * 12
    )
    log_probs = learn_languages(docs, docs_per_language=4).piece_logs
    assert 1 <= np.count_nonzero(log_probs > log_probs.min() + 5) <= 4


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir, sample):
    actual = document_languages(spark, sample_dir).collect()
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sample
    }
    assert {row.doc_id: row.held_out for row in actual} == is_held_out
    assert (
        np.mean([r.lang_pred == sample[r.doc_id]["lang"] for r in actual if r.held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_handles_edge_case_rows(odd_docs, no_docs):
    profiles = learn_languages(odd_docs, iterations=1)
    actual = identify_languages(odd_docs, profiles).collect()
    assert Counter(row[:5] for row in actual) == Counter(EDGE_CASE_ROWS)
    for row in actual:
        if any(character.isalpha() for character in row.text or ""):
            assert (
                row.lang_pred in ("en", "fr") and 0.5 * bool(row.lang) <= row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    untrained_df = identify_languages(odd_docs, learn_languages(no_docs))
    assert set(sorted_rows(untrained_df, "lang_pred", "score", "row")) == {
        ("und", 0, "mine")
    }
    assert filter_by_language_score(odd_docs, learn_languages(no_docs)).count() == 9
    assert identify_languages(no_docs, profiles).collect() == []
