"""Exact k-nearest-neighbour search by cosine similarity."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martwright.operators.matrices import (
    EXCLUDED_SCORE,
    EMBEDDING,
    BATCH_ROWS,
    as_matrix,
    top_k_matches,
    normalize_rows,
)
from martwright.operators.ranking import top_per_key
from martwright.operators.tiles import BLOCK_ROWS, CELL, VISITOR, map_tiles
from martwright.sources.scratch import checkpoint

# If both sides have an array column of this name, matches whose arrays overlap are excluded.
AVOID = "avoid"


def _build_inverted_index(table: pa.Table, elements: pa.ChunkedArray) -> dict:
    """Map ``elements`` to the indices of the rows whose ``avoid`` array contains them."""
    lists = table[AVOID].combine_chunks()
    pairs = pa.table({"element": lists.flatten(), "row": pc.list_parent_indices(lists)})
    pairs = pairs.filter(pc.is_in(pairs["element"], elements))
    grouped = pairs.group_by("element").aggregate([("row", "list")]).to_pylist()
    return {group["element"]: np.array(group["row_list"]) for group in grouped}


def _match_batch(
    corpus: pa.Table, query_table: pa.Table, query_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    exclusions = []
    if AVOID in query_table.column_names:
        query_index = _build_inverted_index(query_table, pc.list_flatten(corpus[AVOID]))
        corpus_index = _build_inverted_index(
            corpus, pc.list_flatten(query_table[AVOID])
        )
        exclusions = [
            (query_index[element], corpus_index[element]) for element in query_index
        ]
    return top_k_matches(
        query_vectors, normalize_rows(as_matrix(corpus)), k, barred=exclusions
    )


def _candidates(
    corpus: pa.Table,
    keys: Sequence[str],
    query_table: pa.Table,
    query_vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` matches within one chunk of the corpus.

    The first column of ``query_table`` must be the query key.
    """
    corpus = corpus.combine_chunks()
    order = pc.sort_indices(corpus, [(key, "ascending") for key in keys]).to_numpy()
    top_rows = np.empty((len(query_vectors), 0), order.dtype)
    cosines = np.empty((len(query_vectors), 0))
    for start in range(0, len(order), BATCH_ROWS):
        rows = order[start : start + BATCH_ROWS]
        indices, scores = _match_batch(corpus.take(rows), query_table, query_vectors, k)
        top_rows = np.hstack([top_rows, rows[indices]])
        cosines = np.hstack([cosines, scores])
        top_k = np.argsort(-cosines, kind="stable")[:, :k]
        top_rows = np.take_along_axis(top_rows, top_k, 1)
        cosines = np.take_along_axis(cosines, top_k, 1)
    if AVOID in query_table.column_names:
        corpus = corpus.drop_columns(AVOID)
    query_indices = np.repeat(np.arange(len(top_rows)), top_rows.shape[1])
    return (
        corpus.drop_columns(EMBEDDING)
        .take(top_rows.ravel())
        .append_column(
            query_table.schema.field(0), query_table.column(0).take(query_indices)
        )
        .append_column("cosine", pa.array(cosines.ravel()))
        .filter(cosines.ravel() > EXCLUDED_SCORE)
    )


def _asked(queries: pa.Table, query_key: str) -> tuple[pa.Table, np.ndarray]:
    columns = [name for name in (query_key, AVOID) if name in queries.column_names]
    return queries.select(columns), normalize_rows(as_matrix(queries))


def _candidate_schema(
    corpus: DataFrame, queries: DataFrame, query_key: str
) -> StructType:
    corpus_fields = corpus.drop(EMBEDDING, CELL, AVOID).schema.fields
    fields = [
        *corpus_fields,
        queries.schema[query_key],
        StructField("cosine", DoubleType()),
    ]
    return StructType(fields).toNullable()


def _rank_candidates(
    candidates: DataFrame, keys: Sequence[str], query_key: str, k: int
) -> DataFrame:
    return top_per_key(candidates, [query_key], [F.desc("cosine"), *keys], k)


def nearest_in_cells(
    corpus: DataFrame,
    keys: Sequence[str],
    queries: DataFrame,
    query_key: str,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like ``nearest_neighbours``, but search only the cells that each query probes.

    ``queries`` has one row per probed cell and only its key, ``embedding`` and ``cell`` columns.
    """

    def search_tile(
        corpus_block: pa.Table, query_block: pa.Table
    ) -> list[pa.RecordBatch]:
        query_table, query_vectors = _asked(query_block, query_key)
        return _candidates(
            corpus_block.drop_columns(query_key), keys, query_table, query_vectors, k
        ).to_batches()

    probes = queries.withColumn(VISITOR, F.lit(True))
    combined = corpus.withColumn(VISITOR, F.lit(False)).unionByName(
        probes, allowMissingColumns=True
    )
    row_keys = [*keys, query_key]
    schema = _candidate_schema(corpus, queries, query_key)
    candidates = map_tiles(
        combined,
        row_keys,
        search_tile,
        schema,
        members_meet=False,
        block_rows=block_rows,
    )
    return _rank_candidates(candidates, keys, query_key, k)


def nearest_neighbours(
    corpus: DataFrame,
    keys: Sequence[str],
    queries: DataFrame,
    query_key: str,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by ``cosine``, with their ``rank``.

    Ties are broken by ``keys``. Both sides need an ``embedding``; other corpus columns are passed
    through. Up to ``block_rows`` queries are sent to every task, which avoids shuffling the corpus.
    Larger query sets are compared with the corpus in tiles.
    """
    queries = queries.select(
        query_key, EMBEDDING, *{AVOID}.intersection(queries.columns)
    )
    collected_queries = queries.limit(block_rows + 1).toArrow()
    if collected_queries.num_rows > block_rows:
        return nearest_in_cells(
            corpus, keys, checkpoint(queries), query_key, k, block_rows
        )
    query_table, query_vectors = _asked(collected_queries, query_key)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _candidates(
                pa.table(batch), keys, query_table, query_vectors, k
            ).to_batches()

    candidates = corpus.mapInArrow(
        search_partition, _candidate_schema(corpus, queries, query_key)
    )
    return _rank_candidates(candidates, keys, query_key, k)
