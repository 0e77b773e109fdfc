import hashlib
from collections import Counter

from pyspark.sql import functions as F

from martwright.llm.exact_duplicates import (
    Bucket,
    TextIndex,
    find_duplicate_groups,
    grow_directory,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    EDGE_CASE_ROWS,
    corpus,
    ascii_lower,
    generate_text,
)
from tests.support import bag, collect_tuples


def brute_force_duplicates(rows):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        digest = hashlib.sha256(ascii_lower(text).encode()).hexdigest()
        yield doc_id, max(matching_ids), len(matching_ids), doc_id == max(
            matching_ids
        ), digest


def test_edge_case_rows_match_brute_force(spark):
    assert bag(find_duplicate_groups(corpus(spark, EDGE_CASE_ROWS))) == Counter(
        brute_force_duplicates(EDGE_CASE_DOCS)
    )


def test_only_overfull_buckets_split_when_the_directory_doubles():
    unsplit = Bucket(0, 1, 4)
    third = Bucket(2, 2, 9)
    fourth = Bucket(3, 2, 8)
    assert grow_directory([1, 1, 1, 1, 5, 4, 4, 4], capacity=10) == [
        unsplit,
        unsplit,
        third,
        fourth,
    ]
    assert grow_directory([1, 1], capacity=10) == [Bucket(0, 0, 2)]
    assert grow_directory([0, 99], capacity=10) == [Bucket(0, 1, 0), Bucket(1, 1, 99)]


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 70, 5)) for doc_id in range(200)]
    index = TextIndex.build(corpus(spark, rows), str(tmp_path / "index"), key_bits=4)
    assert bag(index.groups()) == Counter(brute_force_duplicates(rows))
    assert max(collect_tuples(index.entries(), "link")) > (1,)
    query_docs = corpus(
        spark, [(1, generate_text(3, 5).upper()), (2, "never seen"), (3, None)]
    )
    assert sorted(collect_tuples(index.look_up(query_docs))) == [
        (1, 143),
        (2, None),
        (3, None),
    ]


def test_skewed_duplicate_group_overflows_into_multiple_pages(
    spark, tmp_path, at_scale
):
    rows = [(doc_id, generate_text(doc_id * (doc_id % 2), 20)) for doc_id in range(600)]
    index = TextIndex.build(
        corpus(spark, rows), str(tmp_path / "index"), page_bytes=12_000
    )
    assert bag(index.groups()) == Counter(brute_force_duplicates(rows))
    assert (
        max(len(members) for (members,) in collect_tuples(index.entries(), "members"))
        < 60
    )
    partition_assignments = collect_tuples(
        index.groups().select("group_size", F.spark_partition_id())
    )
    duplicates_per_partition = Counter(
        partition_id
        for group_size, partition_id in partition_assignments
        if group_size == 300
    )
    assert duplicates_per_partition.total() == 300 and len(duplicates_per_partition) > 2


def test_lookup_reads_only_pages_for_queried_keys(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id * (doc_id % 2), 20)) for doc_id in range(600)]
    index = TextIndex.build(
        corpus(spark, rows), str(tmp_path / "index"), page_bytes=12_000
    )
    query_docs = corpus(
        spark, [(1, generate_text(0, 20)), (2, generate_text(7, 20)), (3, "never seen")]
    )
    assert sorted(collect_tuples(index.look_up(query_docs))) == [
        (1, 598),
        (2, 7),
        (3, None),
    ]
    assert set(collect_tuples(index.pages_for(query_docs))) < set(
        collect_tuples(index.entries(), "page")
    )
    assert collect_tuples(index.look_up(corpus(spark, []))) == []


def test_case_sensitive_matching(spark):
    groups = find_duplicate_groups(
        corpus(spark, [(1, "a"), (2, "A"), (3, "a")]), ignore_case=False
    )
    assert sorted(collect_tuples(groups, "doc_id", "keep_id")) == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_empty_corpus(spark):
    assert collect_tuples(find_duplicate_groups(corpus(spark, []))) == []
