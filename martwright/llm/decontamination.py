"""Find short benchmark items inside long documents.

MinHash estimates Jaccard similarity, which is tiny between an item and a long text containing it.
Containment converts to a usable Jaccard threshold only when both sizes are known (Zhu et al.,
2016). Items are therefore partitioned by size, and for each partition a document is split into
overlapping windows of twice the maximum item size. Each partition uses enough hashes to keep the
false negative rate below ``miss_rate`` at its own threshold. An item that matches a window on any
hash is a candidate, which is then verified against the exact shingles of the whole document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import Batches, select_texts, working_steps
from martwright.llm.words import (
    HashLookup,
    Words,
    run_offsets,
    distinct,
    mix64,
    intersection_size,
    run_indices,
    concat_ranges,
    rebatch_by_bytes,
)
from martwright.operators.numbering import running_total
from martwright.sources.scratch import materialize
from martwright.sources.sizes import repartition_small_input

# Maximum shingles per item in the smallest partition. The limit doubles with each partition.
_MIN_PARTITION_SIZE = 16
_MATCHES_SCHEMA = "doc_id long, item_id long, containment double"


def _permutations(count: int) -> np.ndarray:
    return (mix64(np.arange(count, dtype=np.uint64)) | 1).astype(np.uint32)


def _minhash_keys(
    minhashes: np.ndarray, permutation_idx: np.ndarray | int
) -> np.ndarray:
    """Pack each MinHash value and its permutation index into a 64-bit key."""
    return minhashes.astype(np.uint64) | np.uint64(permutation_idx) << 32


def required_hash_count(
    size: int, window: int, threshold: float, miss_rate: float
) -> int:
    """Return the number of hashes needed to detect a ``size``-shingle item in a matching window."""
    overlap = threshold * size
    jaccard = overlap / (size + window - overlap)
    return math.ceil(math.log(miss_rate) / math.log1p(-jaccard))


@dataclass(frozen=True)
class _Partition:
    """MinHash signatures of the items whose shingle count is in ``(size / 2, size]``."""

    size: int
    hashes: int
    signatures: HashLookup
    items: np.ndarray


class _ItemIndex:
    """MinHash index of the benchmark items that share a shingle width."""

    def __init__(self, items: pa.Table, width: int, threshold: float, miss_rate: float):
        self.width, self.threshold = width, threshold
        self.ids = items["item_id"].to_numpy()
        self.sets = Words.folded(items["text"]).shingle_sets(width)
        sizes = np.array([len(shingle_set) for shingle_set in self.sets])
        limits = np.maximum(
            1 << np.ceil(np.log2(sizes)).astype(int), _MIN_PARTITION_SIZE
        )
        self.partitions = []
        for limit in distinct(limits).tolist():
            members = np.flatnonzero(limits == limit)
            num_hashes = required_hash_count(
                sizes[members].min(), 2 * limit, threshold, miss_rate
            )
            multipliers = _permutations(num_hashes)
            uint32_sets = (
                self.sets[item_idx].astype(np.uint32) for item_idx in members
            )
            minhashes = [
                np.outer(multipliers, shingles).min(axis=1) for shingles in uint32_sets
            ]
            keys = _minhash_keys(np.array(minhashes), np.arange(num_hashes)).ravel()
            order = np.argsort(keys)
            partition = _Partition(
                limit, num_hashes, HashLookup(keys[order]), members[order // num_hashes]
            )
            self.partitions.append(partition)

    def _candidates(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return ``doc_idx * num_items + item_idx`` where an item shares a hash with a window."""
        chunk_counts = -(-counts // _MIN_PARTITION_SIZE)
        offsets = run_offsets(counts)
        doc_idx = run_indices(chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        # One column per chunk. A document's last chunk is padded with its last shingle.
        positions = (
            offsets[doc_idx]
            + chunk_idx * _MIN_PARTITION_SIZE
            + np.arange(_MIN_PARTITION_SIZE)[:, None]
        )
        chunks = shingles.astype(np.uint32)[
            np.minimum(positions, offsets[doc_idx + 1] - 1)
        ]
        multipliers = _permutations(
            max(partition.hashes for partition in self.partitions)
        )
        minhashes = np.array(
            [(chunks * multiplier).min(axis=0) for multiplier in multipliers]
        )

        candidates = []
        for partition in self.partitions:
            stride = partition.size // _MIN_PARTITION_SIZE
            starts = np.flatnonzero(chunk_idx % stride == 0)
            last_chunk = run_offsets(chunk_counts)[doc_idx[starts] + 1] - 1
            window_chunks = (
                np.minimum(starts + step, last_chunk) for step in range(2 * stride)
            )
            chunk_hashes = minhashes[: partition.hashes]
            window_hashes = reduce(
                np.minimum, (chunk_hashes.take(idx, axis=1) for idx in window_chunks)
            )
            keys = _minhash_keys(window_hashes, np.arange(partition.hashes)[:, None])
            hits, entries = partition.signatures.find(keys.ravel())
            matched_docs = doc_idx[starts[hits % max(len(starts), 1)]]
            candidates.append(matched_docs * len(self.ids) + partition.items[entries])
        return distinct(np.concatenate(candidates))

    def search(self, words: Words) -> Iterator[tuple[int, int, float]]:
        """Yield the document index, item id and containment of each verified match."""
        shingles, counts = words.shingles(self.width)
        offsets, doc_sets = run_offsets(counts), {}
        for doc_idx, item_idx in zip(
            *np.divmod(self._candidates(shingles, counts), len(self.ids))
        ):
            if doc_idx not in doc_sets:
                doc_sets = {
                    doc_idx: distinct(shingles[offsets[doc_idx] : offsets[doc_idx + 1]])
                }
            containment = intersection_size(
                self.sets[item_idx], doc_sets[doc_idx]
            ) / len(self.sets[item_idx])
            if containment >= self.threshold:
                yield doc_idx, self.ids[item_idx], containment


def _search_block(
    texts: DataFrame,
    items: pa.Table,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    widths = np.minimum(Words.folded(items["text"]).counts, shingle_words)
    indexes = [
        _ItemIndex(items.filter(widths == width), width, threshold, miss_rate)
        for width in distinct(widths[widths > 0]).tolist()
    ]

    def search_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, size=1 << 19):
            words = Words.folded(batch["text"])
            if matches := [match for index in indexes for match in index.search(words)]:
                row_indices, item_ids, containments = map(np.array, zip(*matches))
                columns = [batch["doc_id"].take(row_indices), item_ids, containments]
                yield pa.record_batch(columns, ["doc_id", "item_id", "containment"])

    return materialize(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    miss_rate: float = 1e-6,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` where containment is at least ``threshold``.

    Containment is the fraction of an item's shingles that occur in the document. ``items`` has an
    integer ``item_id`` and a ``text``. Case and ASCII punctuation are ignored. An item shorter
    than a shingle must match in full. Items with no id or no words never match, nor do null or
    empty documents. Duplicate rows on either side yield one match with the highest containment.
    Documents are never shuffled: they are scanned once per ``block_bytes`` of items.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingles cannot be empty, and the threshold and miss rate are shares"
        )
    texts = repartition_small_input(select_texts(docs), "doc_id")
    item_texts = select_texts(
        items.select(F.col("item_id").alias("doc_id"), "text")
    ).toDF("item_id", "text")
    # Add a fixed overhead: even the shortest item's signature costs a few hundred bytes of text.
    item_bytes = F.octet_length("text") + 256
    with working_steps(docs.sparkSession):
        item_blocks = running_total(
            item_texts.distinct(), [], ["item_id", "text"], item_bytes, "end"
        )
        item_blocks = materialize(
            item_blocks.withColumn("block", F.floor(F.col("end") / block_bytes))
        )
        matches = []
        for block in range((item_blocks.agg(F.max("block")).first()[0] or 0) + 1):
            block_table = item_blocks.filter(F.col("block") == block).toArrow()
            matches.append(
                _search_block(texts, block_table, shingle_words, threshold, miss_rate)
            )
        pairs = reduce(DataFrame.union, matches).groupBy("doc_id", "item_id")
        return materialize(
            pairs.agg(F.max("containment").alias("containment")), lasting=True
        )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, containment)`` for each row of ``docs``.

    ``matches`` comes from ``find_benchmark_matches``. ``item_id`` is the match with the highest
    containment, with ties broken by smallest id. Clean documents have a null ``item_id`` and a
    containment of 0.
    """
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    flagged = (
        select_texts(docs)
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select(
        "doc_id", is_contaminated, "n_items", "item_id", "containment"
    )
