from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from martwright.llm.jaccard_join import find_similar_groups, find_similar_pairs
from martwright.llm.jaccard_tiles import JaccardSimilarity
from martwright.llm.words import LOWER_CASE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    ascii_lower,
    generate_text,
    split_words,
)
from tests.support import bag, collect_tuples


def shingle_set(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + width]) for i in starts)


def links(shingle_sets, threshold):
    for (left_id, a), (right_id, b) in combinations(
        sorted(shingle_sets, key=lambda row: row[0]), 2
    ):
        overlap = len(a & b)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(a) + len(b) - overlap
        ):
            yield left_id, right_id, overlap, len(a) + len(b) - overlap


def brute_force_groups(rows, width, threshold):
    shingle_sets = [
        (doc_id, shingle_set(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for left_id, right_id, *_ in links(shingle_sets, threshold):
        low, high = sorted((group_ids[left_id], group_ids[right_id]))
        group_ids = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in group_ids.items()
        }
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id]) for doc_id, shingles in shingle_sets
    )


def make_near_duplicates():
    """Build near-duplicates on both sides of the similarity threshold and a size band boundary."""
    texts = [
        apply_random_edits(generate_text(2, 131), seed, seed % 5) for seed in range(60)
    ]
    texts += [generate_text(3, length) for length in range(56, 80)]
    chain_words = generate_text(4, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        generate_text(5, 40) + " " + generate_text(seed, 12) for seed in range(100, 130)
    ]
    texts += [generate_text(seed, 30, vocabulary=2) for seed in range(40)]
    return [(100 + 37 * i % len(texts), text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("width, threshold, block_docs", [(4, 0.85, 256), (5, 0.8, 3)])
def test_groups_match_brute_force(spark, width, threshold, block_docs):
    rows = EDGE_CASE_ROWS + make_near_duplicates()
    groups_df = find_similar_groups(
        corpus(spark, rows), width, threshold, block_docs=block_docs
    )
    assert bag(groups_df) == brute_force_groups(rows, width, threshold)


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark, at_scale):
    shingle_sets = sorted(
        (doc_id, shingle_set(text, 3)) for doc_id, text in make_near_duplicates()
    )
    canonical_ids = {shingles: doc_id for doc_id, shingles in reversed(shingle_sets)}
    pairs_df, members_df = find_similar_pairs(
        corpus(spark, make_near_duplicates()), 3, 0.4, block_docs=16
    )
    assert bag(members_df) == Counter(
        (doc_id, len(s), canonical_ids[s]) for doc_id, s in shingle_sets
    )
    assert bag(pairs_df) == Counter(
        links([(doc_id, s) for s, doc_id in canonical_ids.items()], 0.4)
    )


def test_threshold_is_inclusive_and_duplicate_ids_are_grouped_per_row(spark):
    def make_text(start, end):
        return " ".join(f"n{i}" for i in range(start, end))

    rows = [
        (1, make_text(0, 20)),
        (2, make_text(0, 17)),
        (3, make_text(4, 20)),
        (9, make_text(0, 20)),
        (9, make_text(50, 150)),
    ]
    groups_df = find_similar_groups(
        corpus(spark, [*rows, (12, make_text(50, 149))]), 1, 0.85
    )
    assert sorted(collect_tuples(groups_df)) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 16, 3),
        (9, 20, 1),
        (9, 100, 9),
        (12, 99, 9),
    ]


def test_near_duplicate_tile_emits_only_spanning_tree_edges():
    ids = list(range(200))
    texts = [apply_random_edits(generate_text(6, 300), seed, 1) for seed in ids]
    tile = pa.record_batch(
        {"tile": [0] * 200, "doc_id": ids, "label": ids, "text": texts}
    )
    edge_batches = JaccardSimilarity(4, Fraction(17, 20), LOWER_CASE).verify(
        [tile], spanning=True
    )
    assert sum(map(len, edge_batches)) == 199


def test_empty_corpus(spark):
    assert collect_tuples(find_similar_groups(corpus(spark, []))) == []
