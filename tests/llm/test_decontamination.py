import random
import re
import string

import pytest

from martwright.llm.decontamination import (
    find_benchmark_matches,
    flag_contaminated,
    required_hash_count,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text, width):
    words = split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )
    width = width or max(min(len(words), 5), 1)
    return width, {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_contamination(docs, items):
    shingled_items = [
        (item_id, *shingles(text, None))
        for item_id, text in items
        if item_id is not None
    ]
    for doc_id, text in docs:
        doc_shingles = dict(
            shingles(text, width) for width in {width for _, width, _ in shingled_items}
        )
        for item_id, width, item_shingles in shingled_items:
            containment = len(item_shingles & doc_shingles[width]) / max(
                len(item_shingles), 1
            )
            if containment >= 0.8 and doc_id is not None:
                yield doc_id, item_id, containment


@pytest.mark.parametrize("block_bytes", [8 << 20, 9000])
def test_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(0)
    sizes = [5, 9, 20, 21, 29, 37, 70, 400] * 3
    items = [
        (item_id, generate_text(900 + item_id, size))
        for item_id, size in enumerate(sizes)
    ]
    docs = list(EDGE_CASE_ROWS)
    for i in range(300):
        text = rng.choice(items)[1]
        leaked_text = apply_random_edits(
            text, i, rng.randrange(len(text.split()) // 20 + 2)
        )
        prefix = generate_text(i, i % 90)
        suffix = generate_text(-i, i % 4)
        docs.append((100 + i, f"{prefix} {leaked_text} {suffix}"))
    docs.append((50, f"{LONG_TEXT}\n{items[2][1].upper().replace(' ', ', ')}."))
    items += [
        items[0],
        (None, "one"),
        (40, None),
        (41, " ... "),
        (42, "One"),
        (43, "comes twice"),
    ]
    input_dfs = corpus(spark, docs), corpus(spark, items, ITEMS_SCHEMA)
    matches = find_benchmark_matches(*input_dfs, block_bytes=block_bytes)
    expected = set(brute_force_contamination(docs, items))
    assert (50, 2, 1.0) in expected and any(
        containment == 0.8 for _, _, containment in expected
    )
    assert sorted(collect_tuples(matches)) == sorted(expected)


def test_smaller_item_requires_more_hashes_for_same_window_size():
    assert required_hash_count(17, 64, 0.8, 1e-6) > required_hash_count(
        32, 64, 0.8, 1e-6
    )
    assert (1 - 32 / 64) ** required_hash_count(32, 64, 1.0, 1e-6) <= 1e-6


def test_every_document_is_flagged_with_best_matching_item(spark):
    docs = corpus(spark, [(1, generate_text(1, 30)), (2, None), (2, None)])
    items = corpus(
        spark,
        [
            (7, generate_text(1, 31)),
            (9, generate_text(1, 12)),
            (8, generate_text(1, 20)),
        ],
        ITEMS_SCHEMA,
    )
    assert sorted(
        collect_tuples(flag_contaminated(docs, find_benchmark_matches(docs, items)))
    ) == [
        (1, True, 3, 8, 1.0),
        *[(2, False, 0, None, 0.0)] * 2,
    ]


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    assert (
        collect_tuples(
            find_benchmark_matches(
                corpus(spark, docs), corpus(spark, items, ITEMS_SCHEMA)
            )
        )
        == []
    )
