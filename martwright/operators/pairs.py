"""Exact all-pairs similarity search over vectors.

The space is partitioned into Voronoi cells around well-separated centroids. Two unit vectors within
distance ``d`` of each other either share a cell, or one of them lies within ``d / 2`` of the
hyperplane between their cells. Each vector is therefore compared with its own cell and probes only
the cells within that margin. The choice of centroids affects performance, never the result.

Within a cell, the first two thirds of each vector's dimensions and the norm of the remainder give
an upper bound on cosine similarity. The exact cosine is computed only for pairs that this bound
does not prune.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.clustering import (
    sample_seeds,
    run_lloyd_iterations,
    init_centres,
)
from martwright.operators.matrices import (
    EMBEDDING,
    DECIMAL_PLACES,
    as_matrix,
    chunked_dot_products,
    round_scores,
    normalize_rows,
)
from martwright.operators.tiles import BLOCK_ROWS, CELL, VISITOR, map_tiles
from martwright.sources.scratch import checkpoint

_MAX_CELLS = 1024
_MIN_CELL_SEEDS = 4
_ROUNDING_SLACK = 10.0**-DECIMAL_PLACES
# Exceeds the worst-case float32 rounding error in a dot product of unit vectors.
_BOUND_SLACK = 1e-3


def _upper_bound_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return lower-dimensional vectors whose dot products upper-bound those of the originals."""
    head, tail = np.hsplit(vectors, [2 * vectors.shape[1] // 3])
    return np.column_stack([head, np.linalg.norm(tail, axis=1)]).astype(np.float32)


def candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices and dot products for the pairs whose upper bound reaches ``threshold``."""
    for start, bounds in chunked_dot_products(
        _upper_bound_vectors(left), _upper_bound_vectors(right)
    ):
        i, j = np.nonzero(bounds >= threshold - _BOUND_SLACK)
        chunk = left[start : start + len(bounds)]
        # Scoring pairs individually beats a full matrix multiplication only when there are few.
        if len(i) > bounds.size // 32:
            yield i + start, j, (chunk @ right.T)[i, j]
            continue
        for offset in range(0, len(i), BLOCK_ROWS):
            a = i[offset : offset + BLOCK_ROWS]
            b = j[offset : offset + BLOCK_ROWS]
            yield a + start, b, np.einsum("ij,ij->i", chunk[a], right[b])


def _score_pairs_in_cells(
    df: DataFrame, key: str, threshold: float, normalise: bool, block_rows: int
) -> DataFrame:
    """Return each cell's matching pairs as structs ``a`` and ``b``, in key order, and ``score``."""

    def score_tile(*blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        is_diagonal = blocks[0] is blocks[1]
        vectors = [
            normalize_rows(as_matrix(b)) if normalise else as_matrix(b) for b in blocks
        ]
        a, b = (
            rows.drop_columns(EMBEDDING).to_struct_array().combine_chunks()
            for rows in blocks
        )
        for i, j, scores in candidate_pairs(*vectors, threshold):
            rounded = round_scores(scores)
            mask = (rounded >= threshold) & ((i <= j) | (not is_diagonal))
            yield pa.record_batch(
                {"a": a.take(i[mask]), "b": b.take(j[mask]), "score": rounded[mask]}
            )

    row_schema = df.drop(EMBEDDING, CELL, VISITOR).schema.toNullable()
    schema = (
        StructType().add("a", row_schema).add("b", row_schema).add("score", "double")
    )
    pairs = map_tiles(
        df, [key], score_tile, schema, members_meet=True, block_rows=block_rows
    )
    a, b = F.col("a"), F.col("b")
    in_order = a[key] <= b[key]
    return pairs.withColumns(
        {"a": F.when(in_order, a).otherwise(b), "b": F.when(in_order, b).otherwise(a)}
    )


def score_matrix(
    vectors: DataFrame,
    key: str,
    *,
    normalise: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the upper triangle of the cosine similarity matrix, including the diagonal.

    Scores are dot products if ``normalise`` is false. The output size is quadratic, so this is
    intended for small inputs such as labelled sets and topic summaries.
    """
    members = vectors.withColumn(VISITOR, F.lit(False))
    return _score_pairs_in_cells(members, key, -math.inf, normalise, block_rows)


def _separated_centres(vectors: DataFrame, key: str, distance: float) -> np.ndarray:
    """Return unit-length centroids of the clusters that are more than ``distance`` apart.

    A hyperplane between closer clusters would pass near most of their vectors and prune nothing.
    """
    num_vectors = vectors.count()
    k = min(math.isqrt(num_vectors), _MAX_CELLS)
    if k < 2:
        return np.empty((0, 0))
    seeds = sample_seeds(vectors, key, k, num_vectors)
    means, sizes = init_centres(seeds, k)
    largest, *remaining = np.argsort(-sizes, kind="stable")
    selected = [largest]
    for index in remaining:
        nearest_distance = np.linalg.norm(means[selected] - means[index], axis=1).min()
        if sizes[index] >= _MIN_CELL_SEEDS and nearest_distance > distance:
            selected.append(index)
    return normalize_rows(run_lloyd_iterations(seeds, means[selected])[0])


def _with_probe_cells(
    vectors: DataFrame, centroids: np.ndarray, distance: float
) -> DataFrame:
    """Explode each vector into one row for its own cell and one per other cell it must probe."""
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = normalize_rows(as_matrix(batch)) @ centroids.T
            nearest_cell = scores.argmax(axis=1)
            margin = scores.max(axis=1, keepdims=True) - scores
            probe_mask = (
                margin
                <= centroid_distances[nearest_cell] * distance / 2 + _ROUNDING_SLACK
            )
            offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()]).astype(
                np.int32
            )
            cells = pa.ListArray.from_arrays(offsets, np.nonzero(probe_mask)[1])
            yield batch.append_column("_home", pa.array(nearest_cell)).append_column(
                "_cells", cells
            )

    schema = f"{vectors.schema.toDDL()}, _home bigint, _cells array<bigint>"
    assigned = checkpoint(vectors.mapInArrow(assign_cells, schema)).withColumn(
        CELL, F.explode("_cells")
    )
    is_visitor = (F.col(CELL) != F.col("_home")).alias(VISITOR)
    probe_info = F.struct(CELL, "_home", "_cells").alias("_tour")
    return assigned.select(*vectors.columns, CELL, is_visitor, probe_info)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs found in both vectors' cells, keeping the match with the lower cell ID."""
    a, b = F.col("a._tour"), F.col("b._tour")
    match_cells = (
        F.when(F.array_contains(visitor["_cells"], member["_home"]), member["_home"])
        for member, visitor in ((a, b), (b, a))
    )
    deduplicated = pairs.filter(a[CELL] == F.least(*match_cells))
    return deduplicated.withColumns(
        {side: F.col(side).dropFields("_tour") for side in "ab"}
    )


def find_similar_pairs(
    vectors: DataFrame, key: str, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find all pairs of distinct rows whose cosine, to six decimals, is at least ``threshold``.

    Returns the rows without their embedding as structs ``a`` and ``b``, in key order, and
    ``score``.
    """
    distance = math.sqrt(max(2 - 2 * (threshold - _ROUNDING_SLACK), 0))
    # A zero vector scores 0 against vectors in every cell, so a threshold <= 0 allows no pruning.
    centroids = _separated_centres(vectors, key, distance) if threshold > 0 else []
    keys_differ = F.col("a")[key] != F.col("b")[key]
    if len(centroids) < 2:
        members = vectors.withColumn(VISITOR, F.lit(False))
        return _score_pairs_in_cells(members, key, threshold, True, block_rows).filter(
            keys_differ
        )
    pairs = _score_pairs_in_cells(
        _with_probe_cells(vectors, centroids, distance),
        key,
        threshold,
        True,
        block_rows,
    )
    return _deduplicate_pairs(pairs.filter(keys_differ))
