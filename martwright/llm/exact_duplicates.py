"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket over
capacity is split on its next bit, and the directory doubles whenever a split exceeds its global
depth (Fagin et al., 1979). Duplicates have identical hashes, so a bucket that splitting cannot
shrink gets overflow pages, and its rows are distributed across them by id.

Each page covers a key range and is processed by one task. Texts with the same key are chained and
compared by their bytes, so a hash collision never merges different texts. Rows are processed only
with DataFrame functions.
"""

import json
import math
import string
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.corpus import select_texts, working_steps
from martwright.operators.joins import semi_join_batch, skew_join
from martwright.sources.scratch import materialize, new_scratch_path

# The directory is collected and broadcast, and has at most 2 ** _MAX_DEPTH slots.
_MAX_DEPTH = 20
# How much deeper than an even split the directory may grow before buckets overflow instead.
_EXTRA_DEPTH = 3
_ROW_OVERHEAD_BYTES = 256

_ENTRIES_SCHEMA = """
    page int, key long, link int, bytes binary, text_sha256 string, members array<long>,
    overflows boolean"""


class Bucket(NamedTuple):
    """A bucket of keys whose leading ``depth`` bits are ``prefix``, with ``load`` bytes of rows."""

    prefix: int
    depth: int
    load: int


def grow_directory(loads: list[int], capacity: int) -> list[Bucket]:
    """Return the bucket for each slot, given the bytes per slot at the maximum directory depth."""
    max_depth = len(loads).bit_length() - 1
    cumulative = [0, *accumulate(loads)]

    def make_bucket(prefix: int, depth: int) -> Bucket:
        span = 1 << (max_depth - depth)
        return Bucket(
            prefix, depth, cumulative[(prefix + 1) * span] - cumulative[prefix * span]
        )

    directory = [make_bucket(0, 0)]
    for depth in range(1, max_depth + 1):
        if all(entry.load <= capacity for entry in directory):
            break
        doubled = (entry for entry in directory for _ in range(2))
        directory = [
            make_bucket(slot, depth) if entry.load > capacity else entry
            for slot, entry in enumerate(doubled)
        ]
    return directory


def _with_hash_key(docs: DataFrame, ignore_case: bool, key_bits: int) -> DataFrame:
    text = F.col("text")
    if ignore_case:
        text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("bytes"), 64 - key_bits), 63 - key_bits
    )
    encoded = select_texts(docs).select("doc_id", text.cast("binary").alias("bytes"))
    return encoded.withColumn("key", key)


def _slot(depth: int) -> Column:
    return F.shiftright("key", 63 - depth).alias("slot")


def _plan_directory(keyed: DataFrame, page_bytes: int) -> tuple[DataFrame, int, int]:
    """Return the directory as ``(slot, first_page, pages)``, with its depth and page count."""
    spark = keyed.sparkSession
    load = F.sum(F.octet_length("bytes") + _ROW_OVERHEAD_BYTES).alias("load")
    slot_loads = materialize(keyed.groupBy(_slot(_MAX_DEPTH)).agg(load))
    total_bytes = slot_loads.agg(F.sum("load")).first()[0] or 1
    target_pages = max(
        math.ceil(total_bytes / page_bytes), spark.sparkContext.defaultParallelism
    )
    target_pages = min(target_pages, 1 << (_MAX_DEPTH - _EXTRA_DEPTH))
    capacity = math.ceil(total_bytes / target_pages)
    max_depth = (target_pages - 1).bit_length() + _EXTRA_DEPTH
    loads = dict(
        slot_loads.groupBy(F.shiftright("slot", _MAX_DEPTH - max_depth))
        .sum("load")
        .collect()
    )
    directory = grow_directory(
        [loads.get(slot, 0) for slot in range(1 << max_depth)], capacity
    )

    depth = len(directory).bit_length() - 1
    buckets, page_count = [], 0
    for bucket, _ in groupby(directory):
        span = 1 << (depth - bucket.depth)
        pages = max(math.ceil(bucket.load / capacity), 1)
        buckets.append(
            [bucket.prefix * span, (bucket.prefix + 1) * span - 1, page_count, pages]
        )
        page_count += pages
    bucket_col = F.explode(
        F.from_json(F.lit(json.dumps(buckets)), "array<array<long>>")
    )
    first_slot, last_slot, first_page, pages = (
        F.col("bucket")[field] for field in range(4)
    )
    slots = (
        spark.range(1, numPartitions=1)
        .select(bucket_col.alias("bucket"))
        .select(F.explode(F.sequence(first_slot, last_slot)), first_page, pages)
    )
    return slots.toDF("slot", "first_page", "pages"), depth, page_count


@dataclass(frozen=True)
class TextIndex:
    """An index from each distinct text in a corpus to its document ids, stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        *,
        ignore_case: bool = True,
        page_bytes: int = 32 << 20,
        key_bits: int = 63,
    ) -> "TextIndex":
        """Index ``docs`` in a new ``folder``. ``ignore_case`` applies to ASCII letters only.

        Texts are shuffled once, into pages of up to ``page_bytes``. Reducing ``key_bits``
        lengthens the collision chains but does not affect results.
        """
        spark = docs.sparkSession
        keyed = _with_hash_key(docs, ignore_case, key_bits)
        with working_steps(spark):
            directory, depth, page_count = _plan_directory(keyed, page_bytes)
            page = F.col("first_page") + F.pmod(F.xxhash64("doc_id"), F.col("pages"))
            partitioned = (
                keyed.withColumn("slot", _slot(depth))
                .join(F.broadcast(directory), "slot", "left")
                .withColumns(
                    {"page": page.cast("int"), "overflows": F.col("pages") > 1}
                )
                .repartitionById(page_count, "page")
            )
            chain_window = Window.partitionBy("page", "key").orderBy("bytes")
            entries = (
                partitioned.groupBy("key", "page", "overflows", "bytes")
                .agg(F.collect_list("doc_id").alias("members"))
                .withColumn("link", F.row_number().over(chain_window))
                .withColumn("text_sha256", F.sha2("bytes", 256))
            )
            entries.write.parquet(f"{folder}/pages", compression="zstd")
        settings = {"ignore_case": F.lit(ignore_case), "key_bits": F.lit(key_bits)}
        directory.withColumns(settings).write.parquet(f"{folder}/directory")
        return cls(spark, folder)

    def directory(self) -> DataFrame:
        """Read the slot-to-page mapping and the settings used to compute the keys."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def _pages(self) -> DataFrame:
        return self.spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{self.folder}/pages")

    def entries(self) -> DataFrame:
        """Return one row per text and page, with the ``keep_id`` and size of its whole group."""
        stored = self._pages()
        join_keys = ["page", "key", "link"]
        max_id = F.array_max("members")
        size = F.size("members").cast("long")
        single_page = stored.filter(~F.col("overflows")).withColumns(
            {"keep_id": max_id, "group_size": size}
        )
        # For texts spanning overflow pages, combine per-page totals without merging member lists.
        overflow = stored.filter("overflows")
        text_window = Window.partitionBy("key", "bytes")
        totals = overflow.select(
            *join_keys, "bytes", max_id.alias("last"), size.alias("size")
        ).select(
            *join_keys,
            F.max("last").over(text_window).alias("keep_id"),
            F.sum("size").over(text_window).alias("group_size"),
        )
        return single_page.unionByName(overflow.join(totals, join_keys))

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every indexed row."""
        members = self.entries().withColumn("doc_id", F.explode("members"))
        is_canonical = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return members.select(
            "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
        )

    def _probes(self, docs: DataFrame) -> DataFrame:
        settings = F.first("ignore_case"), F.first("key_bits"), F.max("slot")
        ignore_case, key_bits, last_slot = self.directory().agg(*settings).first()
        return _with_hash_key(docs, ignore_case, key_bits).withColumn(
            "slot", _slot(last_slot.bit_length())
        )

    def pages_for(self, docs: DataFrame) -> DataFrame:
        """Return every ``page`` that the directory maps these documents' texts to."""
        slots = self._probes(docs).select("slot").distinct()
        buckets = (
            self.directory()
            .join(slots, "slot")
            .select("first_page", "pages")
            .distinct()
        )
        last_page = F.col("first_page") + F.col("pages") - 1
        page_ids = F.sequence("first_page", last_page).cast("array<int>")
        return buckets.select(F.explode(page_ids).alias("page"))

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for ``docs``, with a null ``keep_id`` for unindexed texts.

        Only the buckets for their keys are scanned, so a small batch reads little of the index.
        """
        candidates = semi_join_batch(
            self._pages(), materialize(self.pages_for(docs)), ["page"]
        )
        indexed = candidates.groupBy("key", "bytes").agg(
            F.max(F.array_max("members")).alias("keep_id")
        )
        joined = skew_join(self._probes(docs), indexed, ["key", "bytes"], "left")
        return joined.select("doc_id", "keep_id")


def find_duplicate_groups(docs: DataFrame, *, ignore_case: bool = True) -> DataFrame:
    """Group identical texts and return ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    ``keep_id`` is the largest id in the group. Null and empty texts form one group. Duplicate rows
    are counted and returned once per occurrence. An empty corpus returns no rows.
    """
    folder = new_scratch_path(docs.sparkSession, "text-index")
    return TextIndex.build(docs, folder, ignore_case=ignore_case).groups()
