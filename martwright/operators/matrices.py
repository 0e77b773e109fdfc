"""NumPy helpers for processing an Arrow batch of vectors within a task.

Spark evaluates array expressions element by element. Computing pairwise similarities as a matrix
product is two orders of magnitude faster.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EMBEDDING = "embedding"

# Cosine similarities are rounded to six decimal places for reporting and ranking.
DECIMAL_PLACES = 6

# Sentinel score for excluded pairs, lower than any cosine similarity.
EXCLUDED_SCORE = -2.0

# Keep chunks small: each Python worker retains its peak memory, and an executor runs many workers.
BATCH_ROWS = 1024
_SCORES_PER_CHUNK = 1 << 20
_ENTRIES_PER_CHUNK = 2048

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)


def split_batches(batches: Iterable[Rows], size: int = BATCH_ROWS) -> Iterator[Rows]:
    """Split batches into zero-copy slices of at most ``size`` rows."""
    for batch in batches:
        yield from (batch.slice(start, size) for start in range(0, len(batch), size))


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert a batch's embeddings to a float64 matrix. All must have the same dimension."""
    values = np.asarray(pc.list_flatten(batch[EMBEDDING]), dtype=np.float64)
    return values.reshape(batch.num_rows, values.size // max(batch.num_rows, 1))


def as_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero, so their cosine similarity is always 0."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to six decimal places and convert negative zeros to 0.0."""
    return np.round(scores, DECIMAL_PLACES) + 0.0


def chunked_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index of each chunk of left rows and its dot products with all right rows."""
    chunk_size = max(_SCORES_PER_CHUNK // max(len(right), 1), 1)
    for start in range(0, len(left) if len(right) else 0, chunk_size):
        yield start, left[start : start + chunk_size] @ right.T


def top_k_matches(
    left: np.ndarray,
    right: np.ndarray,
    k: int,
    decimals: int = DECIMAL_PLACES,
    barred: Sequence[tuple[np.ndarray, np.ndarray]] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and rounded dot products of the top ``k`` right rows for each left row.

    Matches are sorted by descending score, with ties broken by the lower right index. Each entry
    of ``barred`` holds left and right row indices, all pairs of which score ``EXCLUDED_SCORE``.
    """
    num_right, scale = len(right), 10.0**decimals
    k = min(k, num_right)
    top_keys = np.empty((len(left), k), dtype=np.int64)
    for start, scores in chunked_dot_products(left, right):
        for rows, columns in barred:
            chunk_rows = rows[(rows >= start) & (rows < start + len(scores))] - start
            scores[np.ix_(chunk_rows, columns)] = EXCLUDED_SCORE
        # Pack the score and index into one integer so that a single partial sort also breaks ties.
        scores *= -scale
        sort_keys = np.rint(scores, out=scores).astype(np.int64)
        sort_keys *= num_right
        sort_keys += np.arange(num_right)
        sort_keys.partition(k - 1)
        top_keys[start : start + len(sort_keys)] = np.sort(sort_keys[:, :k])
    return top_keys % num_right, -(top_keys // num_right) / scale


def sums_by_label(
    matrix: np.ndarray, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Sum the matrix rows for each label from 0 to ``num_labels - 1``."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    sums = np.zeros((num_labels, matrix.shape[1]), dtype=matrix.dtype)
    for label, rows in zip(unique_labels, np.split(order, starts[1:])):
        sums[label] = matrix[rows].sum(axis=0)
    return sums


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray | float,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix of ``num_rows`` rows, in coordinate (COO) format, by a dense one.

    Each chunk of entries is expanded into a dense block covering only the rows and columns it
    uses, then multiplied in a single operation.
    """
    order = np.argsort(rows, kind="stable")
    weights = np.broadcast_to(weights, len(rows))
    product = np.zeros((num_rows, dense.shape[1]))
    for start in range(0, len(order), _ENTRIES_PER_CHUNK):
        chunk = order[start : start + _ENTRIES_PER_CHUNK]
        row_ids, i = np.unique(rows[chunk], return_inverse=True)
        col_ids, j = np.unique(columns[chunk], return_inverse=True)
        block = np.bincount(
            i * len(col_ids) + j, weights[chunk], len(row_ids) * len(col_ids)
        )
        product[row_ids] += block.reshape(len(row_ids), -1) @ dense[col_ids].astype(
            np.float64
        )
    return product
