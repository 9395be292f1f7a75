"""Subword segmentation lattices and the forward-backward algorithm over them.

Traversal is vectorized across words and advances one byte position at a time.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.llm.batches import slices_by_cost, lengths_to_offsets

LATTICE_BYTES = 1 << 18

_LETTER_BYTE = re.compile(rb"[A-Za-z\x80-\xff]")


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Node 0 is the root; edge n leads to node n + 1."""

    def __init__(self, pieces: list[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        edges, node_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            node_to_piece[node] = piece_id
        self.size = len(pieces)
        self.is_letterless = np.array(
            [not _LETTER_BYTE.search(piece) for piece in pieces]
        )
        self.edges = pd.Index(list(edges), dtype=np.int64)
        self.piece_at = np.full(len(edges) + 1, -1)
        self.piece_at[list(node_to_piece)] = list(node_to_piece.values())

    @classmethod
    def from_ranks(cls, content: bytes) -> "PieceTrie":
        """Build a trie from a rank file with one base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(line.split()[0]) for line in content.splitlines() if line]
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such edge."""
        return self.edges.get_indexer(nodes << 8 | next_bytes) + 1


class _Step(NamedTuple):
    """Pieces that end at the same byte offset within their words, single-byte pieces first."""

    ends: np.ndarray
    word: np.ndarray
    begin: np.ndarray
    piece: np.ndarray


class Lattice:
    """All vocabulary piece matches in a batch of words, each word prefixed with a space."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        lengths = pc.binary_length(words).to_numpy() + 1
        # Pad each word with one byte so its end position is distinct from the next word's start.
        padded = b"".join(
            [b" ", b"  ".join(words.cast(pa.large_binary()).to_numpy(False)), b" "]
        )
        offsets = lengths_to_offsets(lengths + 1)
        self.trie = trie
        self.data = np.frombuffer(padded, np.uint8)
        self.word_ends = offsets[1:] - 1
        self.longest_first = offsets[np.argsort(-lengths, kind="stable")]
        self.unfinished = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

    @classmethod
    def parts(
        cls, trie: PieceTrie, words: pa.Array
    ) -> Iterator[tuple[slice, "Lattice"]]:
        """Split `words` into chunks of bounded size and yield each chunk's slice and lattice."""
        for span in slices_by_cost(
            pc.binary_length(words).to_numpy() + 2, LATTICE_BYTES
        ):
            yield span, cls(trie, words[span])

    def _steps(self) -> Iterator[_Step]:
        word_idx = nodes = starts = np.empty(0, np.int64)
        for depth, n_words in enumerate(self.unfinished.tolist()):
            pos = self.longest_first[:n_words] + depth
            active = (word_idx < n_words) & (nodes > 0)
            word_idx = np.concatenate([np.arange(n_words), word_idx[active]])
            starts = np.concatenate([pos, starts[active]])
            parents = np.concatenate([np.zeros(n_words, np.int64), nodes[active]])
            nodes = self.trie.children(parents, self.data[pos][word_idx])
            piece_ids = self.trie.piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            yield _Step(pos + 1, word_idx[matches], starts[matches], piece_ids[matches])

    @staticmethod
    def _advance(forward: np.ndarray, log_probs: np.ndarray, step: _Step) -> None:
        path_scores = forward[step.begin] + log_probs[step.piece]
        single_byte_scores = path_scores[: len(step.ends)]
        ratios = np.exp(path_scores - single_byte_scores[step.word])
        forward[step.ends] = single_byte_scores + np.log(np.bincount(step.word, ratios))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood per model and word, using the forward algorithm."""
        forward = np.zeros((len(log_probs), len(self.data)))
        for step in self._steps():
            for model_forward, model_log_probs in zip(forward, log_probs):
                self._advance(model_forward, model_log_probs, step)
        return forward[:, self.word_ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by `word_counts`."""
        steps = list(self._steps())
        forward, flow = np.zeros((2, len(self.data)))
        for step in steps:
            self._advance(forward, log_probs, step)
        flow[self.word_ends], piece_counts = word_counts, np.zeros(self.trie.size)
        for step in reversed(steps):
            end = step.ends[step.word]
            counts = flow[end] * np.exp(
                forward[step.begin] + log_probs[step.piece] - forward[end]
            )
            flow[step.begin] += counts
            np.add.at(piece_counts, step.piece, counts)
        return piece_counts
