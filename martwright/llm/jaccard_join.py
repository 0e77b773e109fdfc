"""Exact Jaccard self-join of documents on word shingles, and the resulting connected components.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets are assigned to bands by the bit length of their size, and replicated to the lower bands
   that may contain a match.
3. Matching sets share one of their rarest shingles. The smallest id with such a shingle in a band
   is its leader. A *candidate group* contains all documents that share any of one leader's
   shingles, so every matching pair appears together in some group.
4. Candidate groups are split into tiles of bounded size. Bitmaps are compared first, and texts are
   joined in for the exact intersection only for documents that may still have a match.

A candidate group may hold a third of the corpus. To find components, it is therefore split into
random tiles first, which is enough to connect near-duplicates. Only documents outside its largest
component are then compared with all the others. No step truncates or samples the data.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    prefilter_by_ids,
    sum_partition_vectors,
    select_texts,
    working_steps,
)
from martwright.llm.jaccard_tiles import (
    NUM_COUNTERS,
    LINKS_SCHEMA,
    PROFILES_SCHEMA,
    TILE_ASSIGNMENTS_SCHEMA,
    JaccardSimilarity,
)
from martwright.llm.words import LOWER_CASE
from martwright.operators.components import connected_components
from martwright.operators.joins import skew_join
from martwright.sources.literals import create_empty_df
from martwright.sources.scratch import materialize
from martwright.sources.sizes import repartition_small_input

_CANDIDATE_GROUP_KEYS = ["leader", "band"]
_BLOCK_SHINGLES = 1 << 20


class SimilarPairs(NamedTuple):
    """Matching ``pairs`` of representatives, and ``members`` mapping documents to representatives."""

    pairs: DataFrame
    members: DataFrame


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size))


def _block_id(num_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "leader", "doc_id"), num_blocks)


def _with_component_label(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    joined = skew_join(df, components.toDF(key, "component"), [key], "left")
    return joined.withColumn("label", F.coalesce("component", key)).drop("component")


@dataclass(frozen=True)
class _Join:
    """A profiled corpus and the stages of its similarity self-join."""

    similarity: JaccardSimilarity
    block_docs: int
    texts: DataFrame
    members: DataFrame
    representatives: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int, threshold: float, block_docs: int
    ) -> "_Join":
        if shingle_words < 1 or block_docs < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles and blocks cannot be empty, and a threshold lies in (0, 1]"
            )
        similarity = JaccardSimilarity(
            shingle_words, Fraction(threshold).limit_denominator(), LOWER_CASE
        )
        texts = repartition_small_input(select_texts(docs), "doc_id")
        counts = sum_partition_vectors(texts, similarity.count_shingles, NUM_COUNTERS)
        ranks = np.empty(NUM_COUNTERS, np.int32)
        ranks[np.argsort(counts, kind="stable")] = np.arange(NUM_COUNTERS)
        ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
        profiles = materialize(
            texts.mapInArrow(
                lambda batches: similarity.profile(batches, ranks_bc.value),
                PROFILES_SCHEMA,
            )
        )
        first_ids = materialize(
            profiles.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        )
        members = skew_join(
            profiles.select("doc_id", "n_shingles", "digest"), first_ids, ["digest"]
        )
        representatives = profiles.filter(F.col("n_shingles") > 0).join(
            first_ids.toDF("digest", "doc_id"), ["digest", "doc_id"], "semi"
        )
        return cls(similarity, block_docs, texts, members, representatives)

    def _in_bands(self) -> DataFrame:
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        min_match_size = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        bands = F.sequence(_size_band(min_match_size), _size_band(F.col("n_shingles")))
        return self.representatives.withColumn("band", F.explode(bands))

    def blocks_for(self, num_docs: Column) -> Column:
        """Return the block count for ``num_docs`` in a band; a block fits fewer long documents."""
        capacity = F.greatest(F.floor(_BLOCK_SHINGLES / F.pow(2, "band")), F.lit(2))
        return F.ceil(num_docs / F.least(capacity, F.lit(self.block_docs)))

    def circles(self) -> DataFrame:
        """Return candidate groups as ``(leader, band, doc_id)``, covering every matching pair."""
        postings = self._in_bands().select(
            F.explode("prefix").alias("shingle"), "band", "doc_id"
        )
        shingle_stats = postings.groupBy("shingle", "band").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("holders")
        )
        shared_shingles = materialize(
            shingle_stats.filter(F.col("holders") > 1).drop("holders")
        )
        joined = postings.join(shared_shingles, ["shingle", "band"])
        return materialize(joined.select(*_CANDIDATE_GROUP_KEYS, "doc_id").distinct())

    def random_tiles(
        self, candidate_groups: DataFrame, large_groups: DataFrame
    ) -> DataFrame:
        """Assign each document to up to two random tiles of its group. Small groups have one tile."""
        num_blocks = F.coalesce("blocks", F.lit(1))
        block_id = F.explode(
            F.array_distinct(
                F.array(_block_id(num_blocks, 0), _block_id(num_blocks, 1))
            )
        )
        assignments = candidate_groups.join(
            large_groups, _CANDIDATE_GROUP_KEYS, "left"
        ).withColumn("block", block_id)
        return assignments.withColumns(
            {
                "tile": F.xxhash64(*_CANDIDATE_GROUP_KEYS, "block"),
                "label": F.col("doc_id"),
            }
        )

    def covering_tiles(self, labelled: DataFrame) -> DataFrame:
        """Build two-block tiles covering all differently labelled pairs in each candidate group.

        The most frequent label fills the last blocks, which need not be compared with each other.
        """
        label_counts = labelled.groupBy(*_CANDIDATE_GROUP_KEYS, "label").count()
        layout = label_counts.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
            F.max(F.struct("count", "label"))["label"].alias("commonest"),
            self.blocks_for(F.sum("count") - F.max("count")).alias("mixed"),
            self.blocks_for(F.max("count")).alias("uniform"),
        )
        num_mixed = F.col("mixed")
        num_uniform = F.col("uniform")
        has_top_label = F.col("label") == F.col("commonest")
        block_id = F.when(
            has_top_label, num_mixed + _block_id(num_uniform, 0)
        ).otherwise(_block_id(num_mixed, 0))
        block_limit = F.when(has_top_label, num_mixed).otherwise(
            num_mixed + num_uniform
        )
        other_blocks = F.explode(
            F.array_remove(F.sequence(F.lit(0), block_limit - 1), block_id)
        )
        assignments = labelled.join(
            materialize(layout.filter(num_mixed > 0)), _CANDIDATE_GROUP_KEYS
        )
        tile = F.xxhash64(
            *_CANDIDATE_GROUP_KEYS,
            F.least(block_id, "other"),
            F.greatest(block_id, "other"),
        )
        return assignments.withColumn("other", other_blocks).withColumn("tile", tile)

    def links(self, assignments: DataFrame, *, spanning: bool) -> DataFrame:
        """Return verified matches between differently labelled documents in the same tile."""
        spark = assignments.sparkSession
        similarity = self.similarity
        assignments = assignments.select("tile", "doc_id", "band", "label")
        with_bitmaps = assignments.join(
            self._in_bands().drop("prefix", "digest"), ["doc_id", "band"]
        )
        tiles = with_bitmaps.repartition("tile").sortWithinPartitions("tile", "doc_id")
        candidates = materialize(
            tiles.mapInArrow(similarity.screen, TILE_ASSIGNMENTS_SCHEMA)
        )
        num_candidates = candidates.count()
        if not num_candidates:
            return create_empty_df(spark, LINKS_SCHEMA)
        # Near-duplicates compress so well that shuffle size is a poor estimate of a task's work.
        num_partitions = max(math.ceil(num_candidates / (16 * self.block_docs)), 1)
        num_partitions = min(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        tiles = candidates.join(
            prefilter_by_ids(self.texts, candidates), "doc_id"
        ).repartition(num_partitions, "tile")
        tiles = tiles.sortWithinPartitions("tile", "doc_id")
        return materialize(
            tiles.mapInArrow(
                lambda batches: similarity.verify(batches, spanning), LINKS_SCHEMA
            )
        )


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_docs: int = 256,
) -> DataFrame:
    """Group similar documents, returning ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the smallest id in the document's connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    one shingle. A null text, or one without words, has no shingles and matches nothing.
    ``threshold`` is inclusive. Rows with duplicate ids are all returned, each in the group of its
    text; an id that is the representative of two texts merges their groups. An empty corpus returns
    no rows. ``block_docs`` controls the tile size and does not affect the result.
    """
    with working_steps(docs.sparkSession):
        join = _Join.of(docs, shingle_words, threshold, block_docs)
        candidate_groups = join.circles()
        block_counts = candidate_groups.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
            join.blocks_for(F.count("*")).alias("blocks")
        )
        large_groups = materialize(block_counts.filter(F.col("blocks") > 1))
        links = join.links(
            join.random_tiles(candidate_groups, large_groups), spanning=True
        )
        components = connected_components(links.select("doc_a", "doc_b"))
        if not large_groups.isEmpty():
            large_group_docs = materialize(
                candidate_groups.join(large_groups, _CANDIDATE_GROUP_KEYS, "semi")
            )
            labelled = materialize(
                _with_component_label(large_group_docs, components, "doc_id")
            )
            links = join.links(join.covering_tiles(labelled), spanning=True)
            if not links.isEmpty():
                components = connected_components(
                    components.union(links.select("doc_a", "doc_b"))
                )
        component_id = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(
            F.col("doc_id")
        )
        labelled_members = _with_component_label(
            materialize(join.members.drop("digest")), components, "first_id"
        )
        result = labelled_members.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )
        return materialize(result, lasting=True)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_docs: int = 256,
) -> SimilarPairs:
    """Find all matching pairs of distinct shingle sets, using the rules of ``find_similar_groups``.

    ``pairs`` is ``(doc_a, doc_b, shared, united)`` with the smaller id first, and ``members`` is
    ``(doc_id, n_shingles, first_id)``. Unlike groups, pairs grow quadratically with the number of
    near-duplicates.
    """
    with working_steps(docs.sparkSession):
        join = _Join.of(docs, shingle_words, threshold, block_docs)
        assignments = join.covering_tiles(
            join.circles().withColumn("label", F.col("doc_id"))
        )
        pairs = join.links(assignments, spanning=False).distinct()
        members = join.members.select("doc_id", "n_shingles", "first_id")
        return SimilarPairs(
            materialize(pairs, lasting=True), materialize(members, lasting=True)
        )
