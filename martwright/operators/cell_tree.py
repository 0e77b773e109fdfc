"""Hierarchical k-means that groups similar vectors into cells, whose count scales with the corpus.

The cells are the leaves of the tree. The top level has at most ``FAN_OUT`` centres, which are sent
to every task. Each lower level splits the cells above it and is stored in a DataFrame, so a million
cells need two levels and a billion need three.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.clustering import (
    sample_vectors,
    fit_clusters,
    nearest_centres,
    init_centres,
)
from martwright.operators.joins import skew_join
from martwright.operators.matrices import (
    EMBEDDING,
    as_column,
    as_matrix,
    split_batches,
    normalize_rows,
)
from martwright.operators.nearest import nearest_neighbours, nearest_in_cells
from martwright.operators.tiles import CELL
from martwright.sources.outputs import write_all
from martwright.sources.scratch import checkpoint, materialize

FAN_OUT = 1024

# Upper bound on average rows per cell. Below it, the cell size roughly equals the cell count.
CELL_ROWS = 1024

TURN = "_turn"

_CHILD, _ASKER = "child", "_asker"
_CHILD_BITS = 11
_SEEDS_PER_CHILD = 16


def _split_cell(seeds: pa.Table) -> pa.Table:
    """Split one cell into child cells by clustering a sample of its vectors."""
    parent = seeds[CELL][0].as_py()
    num_children = seeds["children"][0].as_py()
    centres, _ = init_centres(
        normalize_rows(as_matrix(seeds.sort_by("luck"))), num_children
    )
    child_ids = (parent << _CHILD_BITS) + np.arange(len(centres))
    columns = [
        np.full(len(centres), parent),
        child_ids,
        as_column(centres.astype(np.float32)),
    ]
    return pa.table(columns, [CELL, _CHILD, EMBEDDING])


def _build_next_level(
    assigned: DataFrame, key: str, cells: DataFrame, rows_per_child: float
) -> DataFrame:
    """Return ``(cell, child, embedding)`` rows. A cell too small to split is its own only child."""
    num_children = F.least(
        F.ceil(F.count("*") / rows_per_child), F.lit(1 << _CHILD_BITS)
    ).alias("children")
    sizes = materialize(
        assigned.groupBy(CELL).agg(F.count("*").alias("rows"), num_children)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(CELL, key), 11) / float(1 << 53)
    seeds = skew_join(
        assigned.select(CELL, EMBEDDING, uniform_hash.alias("luck")), sizes, [CELL]
    )
    seeds = seeds.filter(
        F.col("luck") * F.col("rows") < _SEEDS_PER_CHILD * F.col("children")
    )
    schema = f"{CELL} bigint, {_CHILD} bigint, {EMBEDDING} array<float>"
    split_cells = checkpoint(seeds.groupBy(CELL).applyInArrow(_split_cell, schema))
    unsplit_cells = cells.join(split_cells, CELL, "anti").select(
        CELL, F.shiftleft(CELL, _CHILD_BITS), F.col(EMBEDDING).cast("array<float>")
    )
    return checkpoint(split_cells.union(unsplit_cells))


def _descend(level: DataFrame, routed: DataFrame, key: str, probes: int) -> DataFrame:
    """Route each vector to the ``probes`` nearest children of its current cells."""
    nearest_children = nearest_in_cells(
        level, [_CHILD], routed.select(key, EMBEDDING, CELL), key, probes
    )
    cells = nearest_children.select(
        key, F.col("rank").alias(TURN), F.col(_CHILD).alias(CELL)
    )
    return checkpoint(routed.filter(F.col(TURN) == 1).drop(TURN, CELL).join(cells, key))


@dataclass(frozen=True)
class CellTree:
    """A k-means tree with top-level ``centres`` and a DataFrame of child cells per lower level."""

    centres: np.ndarray
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def grow(
        cls, vectors: DataFrame, key: str, total: int, fan_out: int = FAN_OUT
    ) -> tuple[CellTree, DataFrame]:
        """Build a tree for ``total`` vectors; return it and the vectors with their ``cell`` ids."""
        num_cells = max(math.isqrt(total), total // CELL_ROWS, 1)
        depth = 1
        while fan_out**depth < num_cells:
            depth += 1
        branching_factor = min(math.ceil(num_cells ** (1 / depth)), fan_out)
        top_level = fit_clusters(
            vectors,
            key,
            branching_factor,
            settled_share=0.9,
            max_iterations=10,
            total=total,
        )
        tree = cls(top_level.centres)
        assigned = tree.route(vectors, key, 1)
        for level in range(2, depth + 1):
            parents = tree.leaves(vectors.sparkSession)
            children = _build_next_level(
                assigned, key, parents, total / branching_factor**level
            )
            tree = cls(top_level.centres, (*tree.levels, children))
            assigned = _descend(children, assigned, key, 1)
        return tree, assigned.drop(TURN)

    def _top(self, spark: SparkSession) -> DataFrame:
        cells = np.arange(len(self.centres))
        return spark.createDataFrame(
            pa.table({CELL: cells, EMBEDDING: as_column(self.centres)})
        )

    def leaves(self, spark: SparkSession) -> DataFrame:
        """Return each leaf ``cell`` with the ``embedding`` of its centre."""
        if not self.levels:
            return self._top(spark)
        return self.levels[-1].select(F.col(_CHILD).alias(CELL), EMBEDDING)

    def branch(self, cell: Column) -> Column:
        """Return the id of a cell's top-level ancestor."""
        return F.shiftright(cell, _CHILD_BITS * len(self.levels)).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write every level to a new directory at ``path``."""
        levels = [self._top(spark).coalesce(1), *self.levels]
        write_all({f"level_{depth}": df for depth, df in enumerate(levels)}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, levels: int) -> CellTree:
        """Load a saved tree that has ``levels`` levels below the top."""
        top_level, *lower_levels = (
            spark.read.parquet(f"{path}/level_{depth}") for depth in range(levels + 1)
        )
        return cls(as_matrix(top_level.toArrow().sort_by(CELL)), tuple(lower_levels))

    def route(self, vectors: DataFrame, key: str, probes: int) -> DataFrame:
        """Return a row for each of a vector's ``probes`` nearest cells, ranked from 1 in ``_turn``."""
        centres = self.centres

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches) if len(centres) else ():
                cells = nearest_centres(
                    normalize_rows(as_matrix(batch)), centres, probes
                )
                yield batch.append_column("_cells", as_column(cells.astype(np.int64)))

        schema = vectors.select(
            "*", F.lit(None).cast("array<bigint>").alias("_cells")
        ).schema
        with_cells = checkpoint(vectors.mapInArrow(add_cells, schema))
        routed = with_cells.select(
            *vectors.columns, F.posexplode("_cells").alias(TURN, CELL)
        )
        routed = routed.withColumn(TURN, F.col(TURN) + 1)
        for level in self.levels:
            routed = _descend(level, routed, key, probes)
        return routed

    def probes_needed(
        self,
        assigned: DataFrame,
        key: str,
        total: int,
        k: int,
        recall: float,
        sample_size: int = 512,
    ) -> int:
        """Estimate how many cells a query must probe to reach the target ``recall`` at ``k``.

        Ground truth comes from an exact search of the corpus for ``sample_size`` of its vectors.
        A neighbour in a cell that routing never reaches counts as a miss.
        """
        queries = checkpoint(
            sample_vectors(assigned, key, sample_size, total).withColumnRenamed(
                key, _ASKER
            )
        )
        corpus = assigned.select(key, EMBEDDING, F.col(CELL).alias("_home"))
        neighbours = nearest_neighbours(corpus, [key], queries, _ASKER, k + 1).filter(
            F.col(key) != F.col(_ASKER)
        )
        neighbour_cells = materialize(
            neighbours.select(_ASKER, F.col("_home").alias(CELL))
        )

        def measure_required_probes(probes: int) -> float:
            probed_cells = self.route(queries, _ASKER, probes).drop(EMBEDDING)
            rank_rows = (
                neighbour_cells.join(probed_cells, [_ASKER, CELL], "left")
                .select(TURN)
                .collect()
            )
            ranks = sorted(rank or math.inf for (rank,) in rank_rows) or [1]
            return ranks[math.ceil(recall * len(ranks)) - 1]

        num_branches = max(len(self.centres), 1)
        probes = min(measure_required_probes(num_branches), 2 * num_branches)
        # In a multi-level tree, a narrower beam can miss cells that a wider one ranked highly.
        while self.levels and measure_required_probes(probes) > probes:
            probes *= 2
        return probes
