"""Spherical k-means whose result does not depend on how the rows are partitioned.

MLlib's k-means initializes from per-partition samples and sums floats in arrival order, so it is
nondeterministic. This version samples seeds by key hash and sums fixed-point integers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.matrices import (
    EMBEDDING,
    as_matrix,
    top_k_matches,
    split_batches,
    sums_by_label,
    normalize_rows,
)

_FIXED_POINT_SCALE = 2.0**32
_TIE_DECIMAL_PLACES = 10
_SEEDS_PER_CENTRE = 16
_MIN_SEEDS = 1024
_SEED_ITERATIONS = 6


class Clustering(NamedTuple):
    """K-means result. Rows are assigned to the nearest of ``anchors``; ``centres`` are the means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    iterations: int
    converged: bool


def sample_vectors(
    vectors: DataFrame, key: str, sample_size: int, total: int
) -> DataFrame:
    """Deterministically sample about ``sample_size`` of the ``total`` rows, and never more."""
    key_hash = F.xxhash64(key)
    if (fraction := 1.25 * sample_size / max(total, 1)) < 1:
        vectors = vectors.filter(key_hash < int((2 * fraction - 1) * 2**63))
    return vectors.select(key, EMBEDDING).orderBy(key_hash, key).limit(sample_size)


def nearest_centres(
    unit_vectors: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each unit vector's ``count`` nearest centres, nearest first."""
    return top_k_matches(
        unit_vectors, normalize_rows(centres), count, _TIE_DECIMAL_PLACES
    )[0].astype(np.int32)


def _means(sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], fallback)


def run_lloyd_iterations(
    seeds: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a fixed number of Lloyd iterations on ``seeds``; return the centres and cluster sizes."""
    for _ in range(_SEED_ITERATIONS):
        labels = nearest_centres(seeds, centres)[:, 0]
        sizes = np.bincount(labels, minlength=len(centres))
        centres = _means(sums_by_label(seeds, labels, len(centres)), sizes, centres)
    return centres, sizes


def sample_seeds(vectors: DataFrame, key: str, k: int, total: int) -> np.ndarray:
    """Sample enough unit vectors to initialize ``k`` centres."""
    sample_size = max(_SEEDS_PER_CENTRE * k, _MIN_SEEDS)
    return normalize_rows(
        as_matrix(sample_vectors(vectors, key, sample_size, total).toArrow())
    )


def init_centres(seeds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` initial centres and the number of seeds assigned to each.

    A small ``k`` can easily miss a small cluster, so it gets several random restarts and the most
    cohesive result is kept.
    """
    unique_seeds = np.array(list({seed.tobytes(): seed for seed in seeds}.values()))
    rng = np.random.default_rng(0)
    restarts = (
        run_lloyd_iterations(seeds, rng.permutation(unique_seeds)[:k])
        for _ in range(max(192 // k, 1))
    )
    return max(
        restarts, key=lambda result: np.linalg.norm(result[0], axis=1) @ result[1]
    )


def _update_centres(
    vectors: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one pass over all rows; return new centres, cluster sizes and the reassigned row count."""
    num_centres, num_dims = centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_centres, num_dims + 2), dtype=np.int64)
        for batch in split_batches(batches):
            unit_vectors = normalize_rows(as_matrix(batch))
            labels = nearest_centres(unit_vectors, centres)
            is_reassigned = labels != (
                labels
                if previous_centres is None
                else nearest_centres(unit_vectors, previous_centres)
            )
            row_stats = np.hstack(
                [
                    np.rint(unit_vectors * _FIXED_POINT_SCALE),
                    np.ones_like(labels),
                    is_reassigned,
                ]
            )
            totals += sums_by_label(
                row_stats.astype(np.int64), labels[:, 0], num_centres
            )
        nonzero_slots = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_slots, "total": totals.ravel()[nonzero_slots]}
        )

    summed = (
        vectors.select(EMBEDDING)
        .mapInArrow(compute_partial_sums, "slot bigint, total bigint")
        .groupBy("slot")
        .agg(F.sum(F.col("total").cast("decimal(19,0)")).cast("double").alias("total"))
        .toArrow()
    )
    totals = np.zeros((num_centres, num_dims + 2))
    totals.flat[summed["slot"].to_numpy()] = summed["total"].to_numpy()
    sizes = totals[:, num_dims].astype(np.int64)
    return (
        _means(totals[:, :num_dims] / _FIXED_POINT_SCALE, sizes, centres),
        sizes,
        int(totals[:, -1].sum()),
    )


def fit_clusters(
    vectors: DataFrame,
    key: str,
    k: int,
    *,
    settled_share: float = 0.985,
    max_iterations: int = 100,
    total: int | None = None,
) -> Clustering:
    """Cluster non-zero vectors until the fraction that keep their cluster reaches ``settled_share``.

    Each iteration is one pass that shuffles only the partial sums of the centres.
    """
    total = vectors.count() if total is None else total
    if not total:
        return Clustering(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64), 0, True
        )
    anchors, _ = init_centres(sample_seeds(vectors, key, k, total), k)
    centres, sizes, _ = _update_centres(vectors, anchors, None)
    for iteration in range(2, max_iterations + 1):
        next_centres, next_sizes, num_reassigned = _update_centres(
            vectors, centres, anchors
        )
        if num_reassigned <= (1 - settled_share) * total:
            return Clustering(anchors, centres, sizes, iteration, True)
        anchors = centres
        centres = next_centres
        sizes = next_sizes
    return Clustering(anchors, centres, sizes, max_iterations, False)


def assign_clusters(vectors: DataFrame, key: str, clustering: Clustering) -> DataFrame:
    """Return each key's ``cluster_id`` and its ``cosine`` similarity to that cluster's centre."""
    anchors = clustering.anchors
    centres = normalize_rows(clustering.centres)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            unit_vectors = normalize_rows(as_matrix(batch))
            labels = nearest_centres(unit_vectors, anchors)[:, 0]
            cosines = np.einsum("ij,ij->i", unit_vectors, centres[labels]).clip(-1, 1)
            yield pa.record_batch(
                {key: batch[key], "cluster_id": labels, "cosine": cosines}
            )

    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, cluster_id int, cosine double"
    return vectors.select(key, EMBEDDING).mapInArrow(assign_batches, schema)
