import random
from collections import Counter, defaultdict

import pytest

from martwright.llm import queries
from martwright.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, split_words
from tests.support import bag, collect_tuples

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    targets, uncapped = {}, {source for source in sizes if weights[source]}
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_copies * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def assert_meets_targets(plan_df, docs, weights, scale=1.5):
    doc_sizes = Counter()
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc_id, text, source in docs:
        if doc_id is not None:
            doc_sizes[doc_id, source] += len(split_words(text))
            source_sizes[source] += len(split_words(text))
    if not isinstance(weights, dict):
        sorted_sources = sorted(
            source_sizes, key=lambda source: (source is None, source)
        )
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
        }
    targets = compute_expected_targets(
        source_sizes, defaultdict(int, weights), scale * sum(source_sizes.values()), 2
    )
    rows = plan_df.collect()
    assert Counter(((r.doc_id, r.source), r.size) for r in rows) == Counter(
        doc_sizes.items()
    )
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets.get(row.source, 0))
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target_error = abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        )
        assert target_error <= max(row.size for row in source_rows) / 2 + 1e-6


def test_corpus_mix_meets_targets(spark, tables):
    docs = collect_tuples(
        queries.read_corpus_table(spark, tables), "doc_id", "text", "source"
    )
    assert_meets_targets(queries.source_mix(spark, tables), docs, [5, 2, 1])


def test_edge_case_rows_are_sampled_according_to_plan(spark):
    sources = ["b", None, "B", "🙂", "\uffee", ""]
    rows = [
        (doc_id, text, sources[(doc_id or 0) % 6]) for doc_id, text in EDGE_CASE_ROWS
    ]
    rows.append((50, None, "without words"))
    docs_df = corpus(spark, rows, SCHEMA)
    plan_df = plan_mix(docs_df, [5, 2, 1], scale=1.5)
    assert_meets_targets(plan_df, rows, [5, 2, 1])
    copies = dict(collect_tuples(plan_df, "doc_id", "copies"))
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(row for row in rows for _ in range(copies.get(row[0], 0)))
    assert bag(mixed_df, "doc_id", "text", "source") == expected


def test_deep_tree_preserves_sampling_probabilities_and_is_partition_independent(
    spark, at_scale
):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.choice([1, 30]), "hot" if n % 9 else "other")
        for n in range(4500)
    ]
    docs_df = corpus(spark, rows, SCHEMA)
    plan_df = plan_mix(docs_df, {"hot": 1}, scale=0.3, fan_in=16)
    assert_meets_targets(plan_df, rows, {"hot": 1}, scale=0.3)
    sampling_rates_df = plan_df.filter("source = 'hot'").groupBy("size").avg("copies")
    assert [rate for _, rate in collect_tuples(sampling_rates_df)] == pytest.approx(
        [0.3 * 9 / 8] * 2, abs=0.035
    )
    assert bag(plan_df) == bag(
        plan_mix(docs_df.repartition(3), {"hot": 1}, scale=0.3, fan_in=16)
    )


def test_oversized_budget_caps_every_document_at_max_copies(spark):
    docs_df = corpus(spark, [(1, "a b", "x"), (2, "c", None)], SCHEMA)
    assert bag(plan_mix(docs_df, {"x": 1, None: 9}, scale=5), "copies") == {(2,): 2}


def test_empty_corpus(spark):
    assert collect_tuples(plan_mix(corpus(spark, [], SCHEMA), [1])) == []
