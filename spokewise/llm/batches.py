"""Working on Arrow batches of texts inside tasks, a bounded amount at a time."""

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row is taken to cost beside its text, so that chunks of empty texts are bounded too.
ROW_BYTES = 64


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read a local tokenizer file, by default the one so named in the folder `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def release_freed_memory() -> None:
    """Give back what Arrow and the C library keep of freed memory, many times a chunk's size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins if runs of these lengths are laid end to end, and where all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices that cost less than `budget` before their last item."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1))
    return (slice(first, end) for first, end in pairwise([*cuts.tolist(), len(costs)]))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into chunks of about `chunk_bytes` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for rows in slices_by_cost(sizes, chunk_bytes):
            yield batch[rows]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, in order, and how many each text has."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    edges = lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    blank = pc.binary_length(flat).to_numpy() == 0
    counts = np.diff(edges - np.searchsorted(np.flatnonzero(blank), edges))
    return flat.filter(~blank) if blank.any() else flat, counts


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each occurrence's index among them, and each text's number of words."""
    words, counts = split_words(texts)
    coded = pc.dictionary_encode(words)
    return coded.dictionary, coded.indices.to_numpy(), counts


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of `values`. An empty run gives 0."""
    sums, filled = np.zeros(len(lengths)), lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=np.float64
    )
    return sums
