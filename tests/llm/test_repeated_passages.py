from collections import Counter

import numpy as np
import pytest

from martwright.llm.repeated_passages import stable_argsort, remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, split_words
from tests.support import get_physical_plan, collect_tuples


def brute_force_passage_removal(rows, window):
    tokenized_docs = [
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs):
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, cleaned_text, len(words), len(removed_positions), tuple(
            sorted(removed_positions)
        )


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 4 << 20), (5, 9000), (13, 4 << 20)]
)
def test_removal_matches_brute_force(spark, window, block_bytes):
    shared_passage = generate_text(0, 60)
    rows = [
        (
            100 + n,
            f"{generate_text(n, n % 20)} {shared_passage}\n{generate_text(-n - 500, n % 7)}",
        )
        for n in range(90)
    ]
    rows += [
        (300 + n, generate_text(n, 80, vocabulary=3)) for n in range(40)
    ] + EDGE_CASE_ROWS
    cleaned_df = remove_repeated_passages(
        corpus(spark, rows), window, block_bytes=block_bytes
    )
    actual = Counter()
    for doc_id, text, n_words, n_removed, spans in collect_tuples(cleaned_df):
        removed_positions = tuple(
            i for span in spans for i in range(span["start"], span["end"])
        )
        actual[
            doc_id, " ".join(split_words(text)), n_words, n_removed, removed_positions
        ] += 1
    assert actual == Counter(brute_force_passage_removal(rows, window))


@pytest.mark.parametrize("count", [0, 1, 5000])
@pytest.mark.parametrize("bits", [3, 40, 62])
def test_stable_argsort_matches_numpy_across_bit_widths(count, bits):
    rng = np.random.default_rng(bits)
    # Generate many ties and many values that differ only in their low-order bits.
    values = rng.choice(rng.integers(0, 1 << bits, 50), count) + rng.integers(
        0, 20, count
    )
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


def test_removal_preserves_remaining_whitespace_and_shuffles_texts_once(spark):
    rows = [
        (1, " a b c\n"),
        (2, "Title\n\n  a\tb c and\tmore\na b c\n"),
        (3, "x y z x y z"),
    ]
    cleaned_df = remove_repeated_passages(corpus(spark, rows), 3)
    texts = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert texts == {1: " a b c\n", 2: "Title\n\n  and\tmore\n", 3: "x y z x y z"}
    assert get_physical_plan(cleaned_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_when_no_document_reaches_window_size(spark, rows):
    cleaned_df = remove_repeated_passages(corpus(spark, rows))
    assert sorted(collect_tuples(cleaned_df, "doc_id", "n_removed")) == [
        (doc_id, 0) for doc_id, _ in rows
    ]
