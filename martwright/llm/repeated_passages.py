"""Deduplicate passages by removing those that already appear in an earlier document.

Most word windows (n-grams) are unique, and grouping them all would shuffle several times the corpus
size. Instead, the corpus is hash-partitioned into blocks and processed in three passes:

1. Each block counts its windows in a count-min sketch (Cormode and Muthukrishnan, 2005), and the
   sketches are merged. The number of counters grows with the corpus, so the sketch is sharded:
   one task merges each counter range and reports to every block which of its counters reached 2.
2. A sketch never undercounts, so all counters of a repeated window reach 2. Only these candidates
   are grouped, by 128-bit fingerprint, to find the first document that contains each one.
3. Each block removes the windows that first appear in an earlier document.

A block emits each window for only one document, so even a passage found in every document is
shuffled once per block. All three passes reuse the same shuffle of the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.llm.corpus import total_text_bytes, select_texts
from martwright.llm.words import (
    Words,
    run_offsets,
    run_start_mask,
    mix64,
    run_indices,
    concat_ranges,
    window_hashes,
)

# Blocks and shards exchange arrays. Each row is a block's full payload for one shard, or the reply.
_MESSAGE_SCHEMA = "block int, shard int, length long, body binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shard": pa.int32(),
        "length": pa.int64(),
        "body": pa.binary(),
    }
)
_CLEANED_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Message = tuple[int, int, np.ndarray]


def _pack_messages(messages: Iterator[Message]) -> pa.Table:
    """Serialize integer arrays to rows, split into byte planes so small values compress well."""
    rows = []
    for block_id, shard_id, values in messages:
        planes = values.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T.ravel()
        body = pa.compress(planes, "zstd", asbytes=True)
        rows.append(
            {"block": block_id, "shard": shard_id, "length": values.size, "body": body}
        )
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _unpack_messages(table: pa.Table) -> Iterator[Message]:
    for row in table.sort_by("shard").to_pylist():
        planes = np.frombuffer(
            pa.decompress(row["body"], 8 * row["length"], "zstd"), np.uint8
        )
        yield row["block"], row["shard"], planes.reshape(8, -1).T.copy().view(
            "<i8"
        ).ravel()


def _shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids)]
    ):
        yield int(shard_ids[start]), slice(start, end)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so word positions match across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of non-negative integers using the much faster ``np.sort``.

    Each index is packed into the low bits of its value. If low bits must be dropped to make room,
    a second sort over the nearly sorted values restores the exact order.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = np.sort(values >> dropped_bits << index_bits | np.arange(len(values))) & (
        (1 << index_bits) - 1
    )
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def _seen_in_earlier_doc(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs under a smaller document id."""
    order = np.lexsort((hash_low, hash_high))
    is_group_start = run_start_mask(hash_high[order]) | run_start_mask(hash_low[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > min_doc_ids[np.cumsum(is_group_start) - 1]
    return is_duplicate


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block and per-shard dedup steps. The sketch has two rows of ``2 ** row_bits`` counters."""

    window: int
    shards: int
    row_bits: int

    @property
    def shard_counters(self) -> int:
        return -(-(2 << self.row_bits) // self.shards)

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's starting word index, document id and two fingerprint halves."""
        block = _sort_block(block)
        words = Words(block["text"])
        window_counts = np.maximum(words.counts - self.window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        hashes = words.hashes()
        fingerprints = [
            window_hashes(h, self.window)[starts] for h in (hashes, mix64(hashes))
        ]
        return (
            starts,
            np.repeat(block["doc_id"].to_numpy(), window_counts),
            np.stack(fingerprints),
        )

    def _counters(self, fingerprints: np.ndarray) -> np.ndarray:
        counter_ids = (fingerprints >> (64 - self.row_bits)).view(np.int64)
        counter_ids[1] += 1 << self.row_bits
        return counter_ids.ravel()

    def sketch(self, block: pa.Table) -> pa.Table:
        """Emit the block's non-zero counters, delta-encoded as ``2 * index_delta + (count >= 2)``."""
        counter_ids = np.sort(self._counters(self._windows(block)[2]))
        is_first = run_start_mask(counter_ids)
        counter_ids, is_repeated = (
            counter_ids[is_first],
            ~np.roll(is_first, -1)[is_first],
        )
        shard_ids = counter_ids // self.shard_counters
        counter_ids -= shard_ids * self.shard_counters
        return _pack_messages(
            (
                block["block"][0].as_py(),
                shard_id,
                2 * np.diff(counter_ids[run], prepend=0) + is_repeated[run],
            )
            for shard_id, run in _shard_slices(shard_ids)
        )

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Merge one shard's counters and flag, for each block, which of its counters reached 2."""
        counts = np.zeros(self.shard_counters, np.uint8)
        requests = []
        for block_id, shard_id, encoded in _unpack_messages(sketches):
            counter_ids = np.cumsum(encoded >> 1)
            counts[counter_ids] = np.minimum(counts[counter_ids] + 1 + (encoded & 1), 2)
            requests.append((block_id, shard_id, counter_ids))
        return _pack_messages(
            (block_id, shard_id, counts[counter_ids] > 1)
            for block_id, shard_id, counter_ids in requests
        )

    def suspects(self, block: pa.Table, flags: pa.Table) -> pa.Table:
        """Emit candidate duplicate windows. Those confirmed locally get a negative shard id."""
        if not flags.num_rows:
            return _pack_messages(iter(()))
        block_id = block["block"][0].as_py()
        starts, doc_ids, fingerprints = self._windows(block)
        counter_ids = self._counters(fingerprints)
        order = stable_argsort(counter_ids)
        counter_flags = np.concatenate(
            [values.astype(bool) for _, _, values in _unpack_messages(flags)]
        )
        is_repeated = np.empty(len(counter_ids), bool)
        is_repeated[order] = counter_flags[
            np.cumsum(run_start_mask(counter_ids[order])) - 1
        ]
        is_candidate = is_repeated.reshape(2, -1).all(axis=0)

        windows = np.vstack(
            [
                fingerprints[:, is_candidate].view(np.int64),
                doc_ids[is_candidate],
                starts[is_candidate],
            ]
        )
        is_local_duplicate = _seen_in_earlier_doc(*windows[:3])
        messages = [(block_id, -1 - block_id, windows[3, is_local_duplicate])]
        windows = windows[:, ~is_local_duplicate]
        windows = windows[:, np.argsort(windows[0] % self.shards, kind="stable")]
        for shard_id, run in _shard_slices(windows[0] % self.shards):
            messages.append((block_id, shard_id, windows[:, run]))
        return _pack_messages(iter(messages))

    def group(self, candidates: pa.Table) -> pa.Table:
        """Return, per block, the start positions of windows that appear in an earlier document."""
        if candidates["shard"][0].as_py() < 0:
            return candidates
        block_ids, shard_ids, payloads = zip(*_unpack_messages(candidates))
        windows = np.hstack([values.reshape(4, -1) for values in payloads])
        is_duplicate = _seen_in_earlier_doc(*windows[:3])
        message_indices = run_indices(
            np.array([len(values) // 4 for values in payloads])
        )[is_duplicate]
        starts = windows[3, is_duplicate]
        return _pack_messages(
            (block_ids[i], shard_ids[0], starts[run])
            for i, run in _shard_slices(message_indices)
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's documents."""
        block = _sort_block(block)
        words = Words(block["text"])
        payloads = [values for _, _, values in _unpack_messages(duplicates)]
        starts = np.sort(np.concatenate([np.empty(0, np.int64), *payloads]))
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        is_span_start = run_start_mask(rows) | (
            np.diff(starts, prepend=0) > self.window
        )
        rows = rows[is_span_start]
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window

        texts = words.raw
        for row, run in _shard_slices(rows):
            # Remove each span's trailing whitespace too, so the remaining text keeps its layout.
            byte_ends = words.starts[np.minimum(span_ends[run], len(words.starts) - 1)]
            byte_ends[span_ends[run] == words.bounds[row + 1]] = words.offsets[row + 1]
            byte_ranges = (
                np.column_stack([words.starts[span_starts[run]], byte_ends])
                - words.offsets[row]
            )
            keep_bounds = [0, *byte_ranges.ravel(), None]
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip(keep_bounds[0::2], keep_bounds[1::2])
            )
        spans = pa.StructArray.from_arrays(
            [span_starts - words.bounds[rows], span_ends - words.bounds[rows]],
            ["start", "end"],
        )
        span_bounds = run_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    rows, span_ends - span_starts, len(texts)
                ).astype(np.int64),
                "removed": pa.ListArray.from_arrays(span_bounds, spans, _SPANS_TYPE),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, text, n_words, n_removed, removed)``.

    A word is removed if it is part of ``window`` consecutive words that also appear in a document
    with a smaller id. Matching uses the original text, without normalization and before any
    removal. ``removed`` lists half-open ranges of word positions. Texts shorter than a window,
    including null and empty ones, are unchanged. Repeats within a document or between rows with
    the same id are kept, and all such rows are returned. An empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    texts = select_texts(docs)
    total_bytes = total_text_bytes(texts)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    n_partitions = max(n_blocks // 4, parallelism)
    # A word and its separator take at least two bytes, so a sketch row has more counters than windows.
    passes = _DedupPasses(
        window, shards=n_partitions, row_bits=max(total_bytes // 2, 1).bit_length()
    )

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(n_partitions, key).groupBy(key)

    def group_into_blocks() -> GroupedData:
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
        return partition_and_group(
            select_texts(docs).withColumn("block", block_id), "block"
        )

    sketches = group_into_blocks().applyInArrow(
        lambda block: passes.sketch(block), _MESSAGE_SCHEMA
    )
    flags = partition_and_group(sketches, "shard").applyInArrow(
        lambda shard: passes.merge(shard), _MESSAGE_SCHEMA
    )
    blocks_with_flags = group_into_blocks().cogroup(partition_and_group(flags, "block"))
    candidates = blocks_with_flags.applyInArrow(
        lambda block, messages: passes.suspects(block, messages), _MESSAGE_SCHEMA
    )
    duplicates = partition_and_group(candidates, "shard").applyInArrow(
        lambda shard: passes.group(shard), _MESSAGE_SCHEMA
    )
    blocks_with_duplicates = group_into_blocks().cogroup(
        partition_and_group(duplicates, "block")
    )
    return blocks_with_duplicates.applyInArrow(
        lambda block, messages: passes.cut(block, messages), _CLEANED_SCHEMA
    )
