from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.corpus import sum_partition_vectors, exclude_ids
from martwright.llm.words import LOWER_CASE, HashLookup, Words, rebatch_by_bytes
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    EDGE_CASE_ROWS,
    corpus,
    ascii_lower,
    split_words,
)
from tests.support import bag

TEXTS = st.lists(st.text(" \t\n\x00aAbé\u00a0🙂", max_size=40), min_size=1, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_match_regex_split_and_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(texts), LOWER_CASE)
    expected = [split_words(ascii_lower(text)) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_distinct_ngram_counts(texts, width):
    for text, shingles in zip(
        texts, Words(pa.array(texts)).shingle_sets(width), strict=True
    ):
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        assert len(shingles) == len({tuple(words[i : i + width]) for i in starts})


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    chunks = ["a" * 8, "b" * 8, "c" * 8]
    texts = [
        "".join(chunks),
        chunks[0] + chunks[2] + chunks[1],
        "x" * 999 + "y",
        "x" * 1000,
    ]
    assert len(set(Words(pa.array(texts)).hashes())) == 4


def test_rebatch_by_bytes_preserves_rows():
    texts = ["", "a" * 25, "b", "", "c" * 9, "d"]
    batches = list(rebatch_by_bytes([pa.record_batch({"text": texts})], size=10))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_hash_lookup_returns_all_matching_keys():
    query_indices, key_indices = HashLookup(np.array([3, 7, 7], np.uint64)).find(
        np.array([7, 1, 3, 515], np.uint64)
    )
    assert list(zip(query_indices, key_indices)) == [(0, 1), (0, 2), (2, 0)]


def test_vectors_are_summed_over_all_partitions(spark):
    def compute_histograms(batches):
        for batch in batches:
            yield np.bincount(batch["id"].to_numpy() % 5000, minlength=5000)

    assert (
        sum_partition_vectors(
            spark.range(15_000, numPartitions=7), compute_histograms, 5000
        ).tolist()
        == [3] * 5000
    )


def test_exclude_ids_keeps_documents_that_collide_with_excluded_ids(spark, monkeypatch):
    monkeypatch.setattr("martwright.llm.corpus._MARKS", 4)
    docs_df = corpus(spark, EDGE_CASE_ROWS).withColumnRenamed("band", "mark")
    filtered_df = exclude_ids(
        docs_df, corpus(spark, [(7, "x"), (7, "x"), (2, "y"), (None, "z")])
    )
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_DOCS if row[0] not in (2, 7)
    )
