"""Approximate k-nearest-neighbour graph construction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.vectors import fingerprint
from martwright.operators.cell_index import with_exact_fallback
from martwright.operators.cell_tree import FAN_OUT, TURN, CellTree
from martwright.operators.joins import skew_join
from martwright.operators.matrices import EMBEDDING
from martwright.operators.nearest import nearest_in_cells
from martwright.operators.ranking import top_per_key
from martwright.sources.scratch import checkpoint

_FINGERPRINT = "_print"


def neighbour_graph(
    vectors: DataFrame,
    key: str,
    k: int,
    recall: float = 0.95,
    *,
    fan_out: int = FAN_OUT
) -> DataFrame:
    """Return ``k`` neighbours per non-zero vector as ``rank``, ``neighbour_id`` and ``cosine``.

    Self-matches are excluded. Duplicate vectors are queried once, and only their ``k`` + 1 lowest
    keys are indexed. This loses no results, since ties are broken by lowest key, and it prevents
    heavily duplicated vectors from skewing one cell.
    """
    hashed = vectors.select(
        key, EMBEDDING, fingerprint(F.col(EMBEDDING)).alias(_FINGERPRINT)
    )
    capped = checkpoint(top_per_key(hashed, [_FINGERPRINT], [key], k + 1))
    queries = capped.filter(F.col("rank") == 1).select(_FINGERPRINT, EMBEDDING)
    corpus = capped.select(key, EMBEDDING)
    corpus_size = capped.count()
    search_k = max(min(k + 1, corpus_size), 1)

    tree, indexed = CellTree.grow(corpus, key, corpus_size, fan_out)
    probes = tree.route(
        queries, _FINGERPRINT, tree.probes_needed(indexed, key, corpus_size, k, recall)
    ).drop(TURN)
    matches = nearest_in_cells(indexed, [key], probes, _FINGERPRINT, search_k)
    matches = with_exact_fallback(matches, corpus, key, queries, _FINGERPRINT, search_k)
    entry = F.struct("rank", F.col(key).alias("neighbour_id"), "cosine")
    candidates = matches.groupBy(_FINGERPRINT).agg(
        F.sort_array(F.collect_list(entry)).alias("_best")
    )

    neighbours = F.slice(
        F.filter("_best", lambda x: x["neighbour_id"] != F.col(key)), 1, k
    )
    return (
        skew_join(hashed.drop(EMBEDDING), candidates, [_FINGERPRINT])
        .select(key, F.posexplode(neighbours).alias("_place", "_entry"))
        .select(
            key,
            (F.col("_place") + 1).alias("rank"),
            "_entry.neighbour_id",
            "_entry.cosine",
        )
    )
