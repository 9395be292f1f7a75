import math
import os
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import neighbours
from tests.llm.corpus import documents

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# The memory pool must outlive every buffer allocated from it.
TRACKED_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def packed_lengths(segments):
    """Return the length of each packed sequence, asserting that its segments are contiguous."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return lengths


def reference_bm25(texts):
    """Return the BM25 weight of each term in each text."""
    term_freqs = [
        Counter(word.strip(".,;:!?\"'()[]").lower() for word in text.split())
        for text in texts
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    length_norms = [1.2 * (0.25 + 0.75 * tf.total() / avg_length) for tf in term_freqs]
    return [
        {
            term: idf[term] * count * 2.2 / (count + length_norm)
            for term, count in tf.items()
        }
        for tf, length_norm in zip(term_freqs, length_norms)
    ]


def best_neighbour(weights, query_id, candidate_ids):
    def score(doc_id):
        return math.fsum(
            weights[doc_id][term] for term in weights[query_id].keys() & weights[doc_id]
        )

    return max(sorted(candidate_ids), key=score)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(-99, 99))))
def test_top_k_matches_are_sorted_by_score_desc_then_key_asc(candidates):
    fields = ["query", "score", "key"]
    limits = np.array([1, 4, 100])
    matches = np.zeros(len(candidates), neighbours._MATCH_DTYPE)
    matches[fields] = candidates
    ranked = sorted(candidates, key=lambda match: (-match[1], match[2]))
    expected = [
        [row for row in ranked if row[0] == query][:k] for query, k in enumerate(limits)
    ]
    assert neighbours._top_k_matches(limits, matches)[fields].tolist() == sum(
        expected, []
    )
