"""NumPy helpers for processing Arrow batches of text on executors."""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 500_000


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes of ``text``, plus at most one oversized text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words and each word's source text index."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


class WordEncoder:
    """Encodes texts word by word as unsigned 32-bit integers, caching each word's encoding.

    ``encode_word`` maps a single word to its list of integers.
    """

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode = encode_word
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all texts and the length of each text's encoding."""
        words, text_indices = split_words(texts)
        vocab = words.dictionary_encode()
        encoded = self._look_up(vocab.dictionary.to_numpy(zero_copy_only=False)).take(
            vocab.indices
        )
        sizes = pc.binary_length(encoded).to_numpy() // 4
        counts = np.bincount(text_indices, sizes, len(texts)).astype(np.int64)
        return (
            np.frombuffer(encoded.buffers()[2] or b"", np.uint32, counts.sum()),
            counts,
        )

    def _look_up(self, words: Sequence[str]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        cache_get = self._known.get
        return pa.array(
            [cache_get(word) or self._learn(word) for word in words], pa.large_binary()
        )

    def _learn(self, word: str) -> bytes:
        self._known[word] = encoded = array("I", self._encode(word)).tobytes()
        return encoded
