import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.queries import read_corpus_table
from martwright.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import bag, collect_tuples

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_removes_only_expected_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    benchmark_text = read_corpus_table(spark, data_dir, "benchmark").first().text
    rows = [(100 + n, generate_text(100 + n, 200)) for n in range(60)] + EDGE_CASE_ROWS
    # Inject a synthetic toxic document, a near-duplicate and a leaked benchmark item.
    rows += [(200, f"{generate_text(2, 80)} you stupid, worthless idiot")]
    rows += [(201, apply_random_edits(generate_text(100, 200), 0, 2))]
    rows += [
        (202, f"{generate_text(3, 300)}\n{benchmark_text}\n{generate_text(4, 300)}")
    ]
    rows_with_source = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    docs_df = input_df = corpus(spark, rows_with_source, SCHEMA)

    remaining_ids = {doc_id for doc_id, _ in rows} - {None}
    *filter_stages, (_, mix_stage), (_, write_stage) = corpus_pipeline.STAGES
    removed_ids_by_stage = [{200}, {3, 10, 201, EDGE_CASE_DOCS[-1][0]}, {202}]
    for (_, stage), removed_ids in zip(
        filter_stages, removed_ids_by_stage, strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.columns == input_df.columns
            and {n for (n,) in collect_tuples(docs_df, "doc_id")} == remaining_ids
        )

    mixed_df = materialize(mix_stage(spark, docs_df, data_dir))
    assert mixed_df.columns == input_df.columns and set(
        collect_tuples(mixed_df)
    ) <= set(collect_tuples(docs_df))
    assert bag(mixed_df.filter("doc_id >= 100"), "doc_id").most_common(1)[0][1] == 2
    written_df = write_stage(spark, mixed_df, data_dir)
    assert bag(written_df, "doc_id") == bag(mixed_df, "doc_id")
    total_tokens, end_offset = written_df.agg(
        F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))
    ).first()
    assert total_tokens == end_offset


@pytest.fixture
def empty_folder(spark, tmp_path) -> str:
    table_schemas = {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in table_schemas.items():
        corpus(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_empty_tables_produce_no_tokens(spark, empty_folder):
    assert collect_tuples(corpus_pipeline.run(spark, empty_folder)) == []
