"""Test the vector operators against brute force, using small blocks to cover every code path."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.operators import clustering, pairs, tiles
from martwright.operators.cell_index import CellIndex
from martwright.operators.cell_tree import FAN_OUT, CellTree
from martwright.operators.nearest import _candidates, nearest_neighbours
from martwright.operators.neighbour_graph import neighbour_graph
from martwright.sources.literals import create_df
from tests.memory import measure_peak_memory_mb
from tests.samples import make_clustered_vectors, brute_force_cosine_similarity
from tests.support import bag, measure_shuffle_writes, collect_tuples


def make_vectors_df(spark, vectors, key_col="id"):
    return create_df(
        spark, enumerate(vectors.tolist()), f"{key_col} bigint, embedding array<float>"
    )


@pytest.fixture
def awkward() -> np.ndarray:
    """Clustered vectors with edge cases: duplicates, a zero vector and a chain linking two clusters."""
    vectors = make_clustered_vectors(400)
    vectors[:30], vectors[30] = vectors[0], 0
    for step, weight in enumerate(np.linspace(0, 1, 20)):
        vectors[40 + step] = np.eye(24)[:2].T @ [weight, 1 - weight]
    return vectors


@pytest.mark.parametrize(
    "block_rows", [16, tiles.BLOCK_ROWS], ids=["tiles", "few queries"]
)
def test_nearest_neighbours_is_exact_and_breaks_ties_by_lowest_key(
    spark, awkward, block_rows
):
    queries = awkward[20:60]
    result_df = nearest_neighbours(
        make_vectors_df(spark, awkward),
        ["id"],
        make_vectors_df(spark, queries, "q"),
        "q",
        3,
        block_rows,
    )
    expected = [
        (query_id, rank, neighbour_id, scores[neighbour_id])
        for query_id, scores in enumerate(
            brute_force_cosine_similarity(queries, awkward)
        )
        for rank, neighbour_id in enumerate(np.argsort(-scores, kind="stable")[:3], 1)
    ]
    assert sorted(collect_tuples(result_df, "q", "rank", "id", "cosine")) == expected


@pytest.mark.parametrize(
    "block_rows", [16, tiles.BLOCK_ROWS], ids=["tiles", "few queries"]
)
def test_nearest_neighbours_excludes_rows_with_overlapping_avoid_values(
    spark, awkward, block_rows
):
    corpus_df = make_vectors_df(spark, awkward[:30]).withColumn(
        "avoid", F.expr("array(id % 2, id + 10)")
    )
    queries_df = make_vectors_df(spark, awkward[:20], "q").withColumn(
        "avoid", F.expr("array(0, q)")
    )
    actual = dict(
        collect_tuples(
            nearest_neighbours(corpus_df, ["id"], queries_df, "q", 1, block_rows),
            "q",
            "id",
        )
    )
    assert actual == {q: 3 if q == 11 else 1 for q in range(20) if q != 1}


@pytest.mark.parametrize("minimum", [0.0, 0.8, 1.0])
def test_similar_pairs_are_complete_and_unique(spark, awkward, minimum):
    scores = brute_force_cosine_similarity(awkward, awkward)
    expected = [
        (a, b, scores[a, b]) for a, b in np.argwhere(np.triu(scores >= minimum, 1))
    ]
    pairs_df = pairs.find_similar_pairs(
        make_vectors_df(spark, awkward), "id", minimum, block_rows=64
    )
    assert (
        sorted(collect_tuples(pairs_df, "a.id", F.col("b.id").alias("other"), "score"))
        == expected
    )


def test_skewed_cell_is_split_into_small_tiles(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id < 800, 0, 1) AS cell", "id % 4 = 0 AS visitor"
    )
    grouped = tiles.group_into_tiles(df, ["id"], members_meet=False, block_rows=50)
    tile_sizes = collect_tuples(
        grouped.applyInArrow(lambda tile: pa.table({"n": [tile.num_rows]}), "n bigint")
    )
    assert len(tile_sizes) == 12 * 4 + 2 * 1 and max(tile_sizes) < (150,)


def test_skewed_cell_vectors_are_not_shuffled_to_every_tile(spark):
    vectors = make_clustered_vectors(600, topics=1)
    actual = []

    def collect_similar_pairs():
        pairs_df = pairs.find_similar_pairs(
            make_vectors_df(spark, vectors), "id", 0.8, block_rows=30
        )
        actual.extend(collect_tuples(pairs_df, "a.id", F.col("b.id").alias("other")))

    shuffled_rows, _ = measure_shuffle_writes(spark, collect_similar_pairs)
    expected = np.argwhere(
        np.triu(brute_force_cosine_similarity(vectors, vectors) >= 0.8, 1)
    )
    assert actual and sorted(actual) == list(map(tuple, expected))
    assert shuffled_rows < 3 * len(vectors)


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    vectors = make_clustered_vectors(3000, topics=5)
    vectors[:50] = vectors[0]
    vectors_df = make_vectors_df(spark, vectors)
    model, repartitioned_model = (
        clustering.fit_clusters(df, "id", 8)
        for df in (vectors_df, vectors_df.repartition(3))
    )
    assert model.converged and np.array_equal(
        model.centres, repartitioned_model.centres
    )

    assignments = sorted(
        collect_tuples(clustering.assign_clusters(vectors_df, "id", model))
    )
    _, labels, assigned_scores = map(np.array, zip(*assignments))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centroid_scores = brute_force_cosine_similarity(
        vectors, np.array([unit_vectors[labels == n].mean(axis=0) for n in range(8)])
    )
    assert assigned_scores == pytest.approx(
        centroid_scores[np.arange(3000), labels], abs=2e-6
    )
    assert (centroid_scores.argmax(axis=1) == labels).mean() >= 0.98
    assert len(set(labels[:50])) == 1 and list(np.bincount(labels)) == list(model.sizes)


@pytest.mark.parametrize(("fan_out", "levels"), [(FAN_OUT, 0), (8, 1)])
def test_reopened_index_meets_recall_target_and_returns_k_results(
    spark, tmp_path, fan_out, levels
):
    corpus = make_clustered_vectors(2000, topics=8)
    queries = make_clustered_vectors(60, topics=8, seed=1)
    CellIndex(spark, str(tmp_path), "id", fan_out=fan_out).build(
        make_vectors_df(spark, corpus)
    )
    index = CellIndex(spark, str(tmp_path), "id")
    assert len(index.tree.levels) == levels
    assert index.vectors.notes["probes"] < index.tree.leaves(spark).count() / 3

    scores = brute_force_cosine_similarity(queries, corpus)
    results = collect_tuples(
        index.search(make_vectors_df(spark, queries, "q"), "q", 10), "q", "id", "cosine"
    )
    assert len(set(results)) == 600 and all(
        scores[q, neighbour_id] == cosine for q, neighbour_id, cosine in results
    )
    assert (
        np.mean([cosine >= np.sort(scores[q])[-10] for q, _, cosine in results]) >= 0.9
    )
    k_exceeds_cell_df = index.search(
        make_vectors_df(spark, queries[:2], "q"), "q", 500, probes=1
    )
    assert bag(k_exceeds_cell_df, "q") == {(0,): 500, (1,): 500}


def test_index_appends_until_size_doubles_then_adds_cells(spark, tmp_path):
    vectors_df = make_vectors_df(spark, make_clustered_vectors(900))
    index = CellIndex(spark, str(tmp_path), "id")
    cell_counts = [
        len(index.add(vectors_df.filter(f"id div 300 = {load_number}")).tree.centres)
        for load_number in range(3)
    ]
    assert cell_counts == [17, 17, 30]
    assert sorted(collect_tuples(index.vectors.read(), "id")) == list(zip(range(900)))


def test_probe_estimate_counts_unreachable_neighbours_as_misses(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 24))
    tree, assigned_df = CellTree.grow(
        make_vectors_df(spark, vectors), "id", 400, fan_out=5
    )
    assert assigned_df.count() == 400
    assert tree.probes_needed(assigned_df, "id", 400, k=5, recall=0.95) > len(
        tree.centres
    )


def test_similarity_bound_prunes_most_pairs_within_a_cluster():
    vectors = make_clustered_vectors(500, topics=1, dimensions=384).astype(np.float64)
    vectors[:, 0] /= 2
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        sum(len(i) for i, _, _ in pairs.candidate_pairs(vectors, vectors, 0.8)) < 1000
    )


@pytest.mark.parametrize(
    "limits", [{}, {"fan_out": 6}], ids=["one level", "two levels"]
)
def test_neighbour_graph_handles_many_duplicate_vectors(spark, limits):
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    scores = brute_force_cosine_similarity(vectors, vectors)
    np.fill_diagonal(scores, -2)
    neighbours = defaultdict(list)
    graph_df = neighbour_graph(make_vectors_df(spark, vectors), "id", 2, **limits)
    for key, _, neighbour_id, cosine in sorted(collect_tuples(graph_df)):
        assert scores[key, neighbour_id] == cosine
        neighbours[key].append(neighbour_id)
    assert Counter(
        len(set(neighbour_ids)) for neighbour_ids in neighbours.values()
    ) == {2: 1500}
    assert (neighbours[0], neighbours[3], neighbours[999]) == ([3, 6], [0, 6], [0, 3])
    second_best_scores = np.sort(scores)[:, -2]
    in_top_k = [
        scores[key, neighbour_ids] >= second_best_scores[key]
        for key, neighbour_ids in neighbours.items()
        if key % 3
    ]
    assert np.mean(in_top_k) >= 0.8


@pytest.mark.parametrize(("count", "edges"), [(1, 0), (2, 2)])
def test_neighbour_graph_handles_fewer_than_k_neighbours(spark, count, edges):
    assert (
        neighbour_graph(
            make_vectors_df(spark, make_clustered_vectors(count)), "id", 2
        ).count()
        == edges
    )


def test_full_batch_search_uses_bounded_memory_and_breaks_ties_by_lowest_key():
    vectors = make_clustered_vectors(10_000, dimensions=384)
    vectors[::2000] = vectors[0]
    corpus = pa.table({"id": np.arange(10_000)[::-1], "embedding": list(vectors)})
    queries = pa.table({"q": np.arange(512)})
    results = []
    query_unit_vectors = vectors[:512] / np.linalg.norm(
        vectors[:512], axis=1, keepdims=True
    )
    assert (
        measure_peak_memory_mb(
            lambda: results.append(
                _candidates(corpus, ["id"], queries, query_unit_vectors, 3)
            )
        )
        < 30
    )
    assert results[0].num_rows == 3 * 512 and results[0]["id"][:3].to_pylist() == [
        1999,
        3999,
        5999,
    ]
