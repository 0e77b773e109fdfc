"""Approximate nearest neighbours: assign vectors to their nearest centre and probe a few cells.

This is the inverted-file (IVF) index of Jégou, Douze and Schmid (2011) without compression, so all
reported cosine similarities are exact.
"""

from __future__ import annotations

from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cell_tree import FAN_OUT, TURN, CellTree
from martwright.operators.joins import semi_join_batch, skew_join
from martwright.operators.matrices import EMBEDDING
from martwright.operators.nearest import nearest_neighbours, nearest_in_cells
from martwright.operators.tiles import CELL
from martwright.session import run_concurrently
from martwright.sources.folding import append_with_compaction
from martwright.sources.scratch import checkpoint, materialize
from martwright.sources.stored import StoredTable, laid_out

_BRANCH = "branch"


def with_exact_fallback(
    matches: DataFrame,
    corpus: DataFrame,
    key: str,
    queries: DataFrame,
    query_key: str,
    k: int,
) -> DataFrame:
    """Return ``matches``, using exact search for queries whose cells had fewer than ``k`` rows."""
    matches = materialize(matches)
    complete_query_keys = matches.filter(F.col("rank") == k).select(query_key)
    incomplete_queries = queries.join(complete_query_keys, query_key, "anti")
    if incomplete_queries.isEmpty():
        return matches
    exact_matches = nearest_neighbours(
        corpus.drop(CELL), [key], incomplete_queries, query_key, k
    )
    return matches.join(complete_query_keys, query_key, "semi").unionByName(
        exact_matches
    )


class CellIndex:
    """A vector index stored at ``path``, partitioned by tree branch and sorted by cell.

    Each row has a ``key`` and an ``embedding``. A search reads any other columns only for its top
    matches. The index is tuned to reach the target ``recall`` at ``k``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        k: int = 10,
        recall: float = 0.99,
        fan_out: int = FAN_OUT,
    ):
        self.spark = spark
        self.folder = path
        self.key = key
        self.k = k
        self.recall = recall
        self.fan_out = fan_out
        self.vectors = StoredTable(spark, f"{path}/vectors", _BRANCH)
        self._trees: dict[str, CellTree] = {}

    @property
    def size(self) -> int:
        return self.vectors.notes.get("size", 0)

    @property
    def tree(self) -> CellTree:
        """The tree referenced by the vector table's metadata.

        Each build saves its own tree, so the tree and the vectors are always consistent.
        """
        if not (notes := self.vectors.notes):
            raise FileNotFoundError(f"no index has been built at {self.folder}")
        if (tree_name := notes["tree"]) not in self._trees:
            loaded = CellTree.load(
                self.spark, f"{self.folder}/{tree_name}", notes["levels"]
            )
            self._trees = {tree_name: loaded}
        return self._trees[tree_name]

    def build(self, vectors: DataFrame, **notes: Any) -> CellIndex:
        """Build or overwrite the index from ``vectors``, which are scanned several times."""
        total = vectors.count()
        tree_name = f"trees/{uuid4().hex}"
        tree, assigned = CellTree.grow(vectors, self.key, total, self.fan_out)
        probes, _ = run_concurrently(
            self.spark,
            lambda: tree.probes_needed(assigned, self.key, total, self.k, self.recall),
            lambda: tree.save(self.spark, f"{self.folder}/{tree_name}"),
        )
        build_metadata = {
            "tree": tree_name,
            "levels": len(tree.levels),
            "probes": probes,
            "built_for": total,
        }
        self.vectors.write(
            self._arranged(assigned, tree), size=total, **build_metadata, **notes
        )
        self._trees = {tree_name: tree}
        return self

    def add(self, vectors: DataFrame, **notes: Any) -> CellIndex:
        """Append vectors to the index atomically.

        The index is rebuilt from the stored vectors whenever it doubles in size. The cell count
        therefore keeps growing, at an amortized cost of at most two reassignments per vector.
        """
        vectors, total = checkpoint(vectors), self.size
        if not total:
            return self.build(vectors, **notes)
        total += vectors.count()
        if total > 2 * self.vectors.notes["built_for"]:
            stored = self.vectors.read().select(vectors.columns)
            return self.build(checkpoint(stored.union(vectors)), **notes)
        apply_layout = partial(self._arranged, tree=self.tree)
        assigned = self.tree.route(vectors, self.key, 1).drop(TURN)
        append_with_compaction(
            self.vectors, apply_layout(assigned), apply_layout, size=total, **notes
        )
        return self

    @staticmethod
    def _arranged(assigned: DataFrame, tree: CellTree) -> DataFrame:
        return laid_out(
            assigned.withColumn(_BRANCH, tree.branch(F.col(CELL))), _BRANCH, CELL
        )

    def _read_cells(self, stored: DataFrame, cells: DataFrame) -> DataFrame:
        tree = self.tree
        cells = cells.select(CELL).distinct()
        branches = cells.select(tree.branch(F.col(CELL))).distinct().collect()
        pruned = stored.filter(F.col(_BRANCH).isin([branch for (branch,) in branches]))
        return semi_join_batch(pruned, cells, [CELL]) if tree.levels else pruned

    def search(
        self, queries: DataFrame, query_key: str, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` matches, reading only its nearest cells."""
        key = self.key
        k = max(min(k, self.size), 1)
        query_columns = (query_key, EMBEDDING)
        probes = probes or self.vectors.notes["probes"]
        routed = self.tree.route(queries.select(*query_columns), query_key, probes)
        stored = self.vectors.read()
        search_columns = (key, EMBEDDING, CELL, F.col(CELL).alias("_home"))
        candidates = self._read_cells(stored, routed).select(*search_columns)
        matches = nearest_in_cells(candidates, [key], routed.drop(TURN), query_key, k)
        unique_queries = routed.filter(F.col(TURN) == 1).select(*query_columns)
        matches = with_exact_fallback(
            matches, stored.select(*search_columns), key, unique_queries, query_key, k
        )
        if payload_columns := stored.drop(key, EMBEDDING, CELL, _BRANCH).columns:
            cell_rows = self._read_cells(
                stored, matches.select(F.col("_home").alias(CELL))
            )
            payloads = cell_rows.select(key, *payload_columns).join(
                matches.select(key).distinct(), key, "semi"
            )
            matches = skew_join(matches, materialize(payloads), [key])
        return matches.drop("_home")

    def recall_of(
        self, matches: DataFrame, queries: DataFrame, query_key: str, k: int
    ) -> DataFrame:
        """Compute per-query recall, counting matches at least as close as the true ``k``-th nearest.

        This runs an exact search of the whole index, so it is a separate step for test queries.
        """
        corpus = self.vectors.read().select(self.key, EMBEDDING)
        exact_by_query = nearest_neighbours(
            corpus, [self.key], queries, query_key, k
        ).groupBy(query_key)
        ground_truth = exact_by_query.agg(
            F.count("*").alias("wanted"), F.min("cosine").alias("bar")
        )
        joined = ground_truth.join(
            matches.select(query_key, "cosine"), query_key, "left"
        )
        hit_count = F.count_if(F.col("cosine") >= F.col("bar"))
        return joined.groupBy(query_key, "wanted").agg(
            hit_count.alias("found"), (hit_count / F.col("wanted")).alias("recall")
        )
