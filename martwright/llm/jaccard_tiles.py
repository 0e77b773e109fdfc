"""Executor-side steps of the Jaccard join: profile shingle sets and compare them within tiles.

A set's bitmap has a bit set for each shingle hash. Each bit that differs between two bitmaps
implies a shingle found in only one set, so the Hamming distance gives an upper bound on the overlap
(Sandes et al., 2017). Only pairs that pass this filter have their sorted arrays intersected.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from martwright.llm.corpus import Batches
from martwright.llm.words import Words, intersection_size, rebatch_by_bytes

PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, prefix array<long>, bitmap binary"
)
TILE_ASSIGNMENTS_SCHEMA = "tile long, doc_id long, label long"
LINKS_SCHEMA = "doc_a long, doc_b long, shared long, united long"

# Number of hash buckets used to rank shingles by frequency.
NUM_COUNTERS = 1 << 20

# Shuffled bitmaps use 2 to 4 bits per shingle; those built within a tile use 16 to 32.
_COARSE, _FINE = 1, 4
_BATCH_ROWS = 10_000


def bitmap_signature(shingles: np.ndarray, log_bits: int) -> np.ndarray:
    """Return a set's bitmap as 64-bit words. ORing its halves gives the next smaller bitmap."""
    bits = np.zeros(max(1 << log_bits, 64), bool)
    bits[shingles.view(np.int64) & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def _to_batches(rows: Iterator[tuple], schema: str) -> Batches:
    names = [field.split()[0] for field in schema.split(",")]
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), names)


def _group_by_tile(rows: Iterable[tuple]) -> Iterator[tuple]:
    for _, tile_rows in groupby(rows, itemgetter(0)):
        yield tuple(zip(*tile_rows))


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose Jaccard similarity over ``shingle_words``-grams reaches ``threshold``."""

    shingle_words: int
    threshold: Fraction
    reading: bytes

    def _sets(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return Words(batch["text"], self.reading).shingle_sets(self.shingle_words)

    def _reached(self, overlap, size_sum):
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sum - overlap)

    def _possible(
        self, sizes, bitmaps, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the bitmap filter against the set at index ``probe``."""
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[probe]
        min_symmetric_diff = np.maximum(
            hamming, np.abs(sizes[candidates] - sizes[probe])
        )
        return candidates[
            self._reached((size_sums - min_symmetric_diff) // 2, size_sums)
        ]

    def count_shingles(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the shingle counts per hash bucket for each batch of texts."""
        for batch in rebatch_by_bytes(batches, size=4 << 20):
            shingles, _ = Words(batch["text"], self.reading).shingles(
                self.shingle_words
            )
            yield np.bincount(
                shingles.view(np.int64) & (NUM_COUNTERS - 1), minlength=NUM_COUNTERS
            )

    def profile(self, batches: Batches, ranks: np.ndarray) -> Batches:
        """Compute the size, digest, prefix and bitmap of each text's shingle set.

        The prefix holds the set's rarest shingles, one more than a matching set can be missing. As
        long as all sets use the same ordering, matching sets share at least one prefix shingle.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        for batch in rebatch_by_bytes(batches):
            shingle_sets, prefixes = self._sets(batch), []
            for shingles in (s.view(np.int64) for s in shingle_sets):
                sort_keys = ranks[shingles & (NUM_COUNTERS - 1)].astype(np.int64) << 32
                sort_keys += np.arange(len(shingles))
                prefix_length = (
                    len(shingles) * (denominator - numerator) // denominator + 1
                )
                prefixes.append(
                    shingles[np.sort(sort_keys)[:prefix_length] & 0xFFFFFFFF]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in shingle_sets],
                    "digest": [
                        hashlib.blake2b(s, digest_size=16).digest()
                        for s in shingle_sets
                    ],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                    "bitmap": [
                        bitmap_signature(s, len(s).bit_length() + _COARSE).tobytes()
                        for s in shingle_sets
                    ],
                }
            )

    def screen(self, batches: Batches) -> Batches:
        """Keep the assignments that may match a differently labelled document in their tile."""

        def iter_candidates() -> Iterator[tuple]:
            columns = "tile", "doc_id", "label", "n_shingles", "bitmap"
            for tiles, ids, labels, sizes, raw_bitmaps in _group_by_tile(
                _iter_rows(batches, *columns)
            ):
                min_width = min(map(len, raw_bitmaps)) // 8
                reshaped = (
                    np.frombuffer(raw, np.uint64).reshape(-1, min_width)
                    for raw in raw_bitmaps
                )
                bitmaps = np.array(
                    [np.bitwise_or.reduce(segments) for segments in reshaped]
                )
                labels, sizes, is_candidate = (
                    np.array(labels),
                    np.array(sizes),
                    np.zeros(len(ids), bool),
                )
                for i in range(1, len(ids)):
                    others = np.flatnonzero(labels[:i] != labels[i])
                    if len(candidates := self._possible(sizes, bitmaps, i, others)):
                        is_candidate[i] = is_candidate[candidates] = True
                yield from (
                    (tiles[0], ids[i], labels[i]) for i in np.flatnonzero(is_candidate)
                )

        return _to_batches(iter_candidates(), TILE_ASSIGNMENTS_SCHEMA)

    def verify(self, batches: Batches, spanning: bool) -> Batches:
        """Return verified matches between differently labelled documents in each tile.

        If ``spanning`` is true, the labels of matched documents are merged, so a tile of
        near-duplicates costs one intersection per document rather than one per pair.
        """

        def iter_shingled_rows() -> Iterator[tuple]:
            for batch in rebatch_by_bytes(batches):
                assignments = _iter_rows([batch], "tile", "doc_id", "label")
                for assignment, shingles in zip(assignments, self._sets(batch)):
                    if len(shingles):
                        yield *assignment, shingles

        def iter_links() -> Iterator[tuple]:
            for _, ids, labels, shingle_sets in _group_by_tile(iter_shingled_rows()):
                labels = np.array(labels)
                sizes = np.array([len(s) for s in shingle_sets])
                log_bits = int(sizes.min()).bit_length() + _FINE
                bitmaps = np.array(
                    [bitmap_signature(s, log_bits) for s in shingle_sets]
                )
                for i in range(1, len(ids)):
                    others = np.flatnonzero(labels[:i] != labels[i])
                    candidates = self._possible(sizes, bitmaps, i, others)
                    while len(candidates):
                        j, candidates = candidates[0], candidates[1:]
                        overlap = intersection_size(shingle_sets[i], shingle_sets[j])
                        size_sum = sizes[i] + sizes[j]
                        if self._reached(overlap, size_sum):
                            yield ids[j], ids[i], overlap, size_sum - overlap
                            if spanning:
                                labels[labels == labels[i]] = labels[j]
                                candidates = candidates[labels[candidates] != labels[i]]

        return _to_batches(iter_links(), LINKS_SCHEMA)
