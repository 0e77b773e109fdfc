"""Tokenize, hash and shingle batches of text within a task, using flat NumPy arrays."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables for text normalization. Any byte mapped to a space is a word delimiter.
_WHITE = b"\t\n\v\f\r"
_MARKS = string.punctuation.encode()
VERBATIM = bytes.maketrans(_WHITE, b" " * len(_WHITE))
LOWER_CASE = VERBATIM.lower()
_PUNCTUATION_TO_SPACE = VERBATIM.translate(bytes.maketrans(_MARKS, b" " * len(_MARKS)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // size)), len(lengths)]
        ):
            yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    bounds = run_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two ascending, non-empty arrays without duplicates."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in order of start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]`` and contains
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, reading: bytes = VERBATIM):
        self.raw = texts.cast(pa.large_binary()).to_pylist()
        # Pad with spaces so an eight-byte load from inside any word stays in bounds.
        joined = b" ".join([b"", *self.raw, b" " * 8]).translate(reading)
        self.data = np.frombuffer(joined, np.uint8)
        in_word = self.data != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._edges += 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = run_offsets(np.array([len(text) + 1 for text in self.raw])) + 1
        self.bounds = np.searchsorted(self._edges, self.offsets) // 2
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize for loose matching: lowercase all scripts and also split on ASCII punctuation."""
        return cls(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)

    def load(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset as a little-endian integer."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[offsets] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.load(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = self.load(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        chunks = mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(chunks, run_offsets(extra_chunks)[:-1])
        return mix64(hashes)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words as strings, optionally only those at ``indices``."""
        if not len(self._edges):
            return pa.array([], pa.large_string())
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, pa.py_buffer(self._edges), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the count per text.

        A text shorter than ``width`` words forms a single shingle; a text with no words has none.
        """
        padded_starts = run_offsets(self.counts + width - 1)
        padded = np.zeros(padded_starts[-1], np.uint64)
        padded[concat_ranges(padded_starts[:-1], self.counts)] = self.hashes()
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return (
            window_hashes(padded, width)[concat_ranges(padded_starts[:-1], counts)],
            counts,
        )

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        hashes, counts = self.shingles(width)
        return [
            distinct(hashes[start:end]) for start, end in pairwise(run_offsets(counts))
        ]


class HashLookup:
    """Look up hashes in an ascending key array, using a bitmap prefilter since most will miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (1 << min(len(keys).bit_length() + 6, 24)) - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[keys & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's index in ``hashes`` and its index in the keys."""
        candidates = np.flatnonzero(
            self._taken.take((hashes & self._mask).astype(np.intp))
        )
        starts = np.searchsorted(self.keys, hashes[candidates])
        counts = np.searchsorted(self.keys, hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), concat_ranges(starts, counts)
