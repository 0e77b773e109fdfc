"""All notes in these tests are synthetic."""

import numpy as np
import onnxruntime
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.plans.search import (
    answers,
    keywords,
    passages,
    queries,
    sentences,
    similarity,
)
from martwright.plans.search.encoders import HASHING_ENCODER, Encoder, onnx_encoder
from martwright.plans.search.passages import PassageIndex
from martwright.sources.literals import create_df
from martwright.sources.readers import read_table
from tests.memory import measure_peak_memory_mb, capture_encoder_batch_fn
from tests.support import bag, collect_tuples
from tests.toy_model import write_toy_model


def make_notes_df(spark, *texts):
    return create_df(spark, enumerate(texts), "admission_id bigint, note string")


def make_questions_df(spark, *texts):
    return create_df(spark, enumerate(texts), "question_id bigint, text string")


def fraction_matching(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_topic_similarity_excludes_self_pairs_and_counts_zero_vectors(spark):
    labelled_rows = [
        ("A", [1, 0]),
        ("A", [3, 4]),
        ("B", [0, 1]),
        ("B", [0, 2]),
        (None, [1, 1]),
    ]
    labelled_rows += [("b", [0, 5]), ("C", [0, 0]), ("C", [1, 0]), ("C", [2, 0])]
    embeddings_df = create_df(
        spark, labelled_rows, "topic string, embedding array<float>"
    )
    centroids_df = similarity.compute_topic_centroids(embeddings_df)
    expected_within = [("A", 2, 0.6), ("B", 2, 1.0), ("C", 3, 0.333333), ("b", 1, None)]
    assert (
        sorted(collect_tuples(similarity.within_topics(centroids_df)))
        == expected_within
    )
    topic_pairs = collect_tuples(similarity.across_topics(centroids_df))
    assert len(topic_pairs) == 6 and {
        ("A", "B", 2, 2, 0.4),
        ("B", "b", 2, 1, 1.0),
    } < set(topic_pairs)


def test_chunks_overlap_and_reconstruct_full_note(spark):
    word_counts = [0, 1, 250, 251, 450, 451, 20_000]
    texts = [
        " \r\n" + "\t ".join(f"w\u00a0{n}" for n in range(word_count))
        for word_count in word_counts
    ]
    chunks = sorted(
        collect_tuples(passages.chunk_text(make_notes_df(spark, *texts, None), "note"))
    )
    for admission_id, (word_count, chunk_count) in enumerate(
        zip(word_counts, [0, 1, 1, 2, 2, 3, 100])
    ):
        note_chunks = [row[1:] for row in chunks if row[0] == admission_id]
        assert [row[:2] for row in note_chunks] == [
            (n, 200 * n) for n in range(chunk_count)
        ]
        reconstructed = [
            word
            for n, *_, text in note_chunks
            for word in text.split(" ")[50 if n else 0 :]
        ]
        assert reconstructed == [f"w\u00a0{n}" for n in range(word_count)]
    with pytest.raises(ValueError):
        passages.chunk_text(make_notes_df(spark), "note", size=5, overlap=5)


def test_keywords_match_whole_tokens_in_any_order(spark, at_scale):
    notes_df = make_notes_df(
        spark, "Fever, COUGH; fever.", "fever fever", "feverish cough", "Café", None
    )
    questions_df = make_questions_df(
        spark, "Who had cough and fever? Cough!", "what about the", None, "cafe"
    )
    assert collect_tuples(
        keywords.find_keyword_matches(notes_df, "admission_id", "note", questions_df)
    ) == [(0, 0, 3)]


def test_embeddings_are_normalized_and_independent_of_batching(spark):
    notes_df = make_notes_df(spark, "dry cough", "the", "?!", "COUGH, dry", "dry cough")
    first, second = (
        np.array(
            [
                v
                for _, v in sorted(
                    collect_tuples(HASHING_ENCODER.embed(df, "note").drop("note"))
                )
            ]
        )
        for df in (notes_df, notes_df.coalesce(1))
    )
    assert first.shape == (5, 384) and np.array_equal(first, second)
    assert np.linalg.norm(first, axis=1) == pytest.approx([1, 1, 0, 1, 1], abs=1e-6)
    assert np.array_equal(first[0], first[3])


def test_rejects_model_with_wrong_embedding_dimensions(spark):
    invalid_encoder = Encoder("narrow", lambda: lambda texts: np.ones((len(texts), 3)))
    with pytest.raises(Exception, match="narrow must give"):
        invalid_encoder.embed(make_notes_df(spark, "text"), "note").collect()


def test_onnx_encoder_matches_synonyms_without_truncating_long_texts(spark, tmp_path):
    write_toy_model(tmp_path, {"fever": [1, 0], "pyrexia": [1, 0], "cough": [0, 1]})
    encoder = onnx_encoder(str(tmp_path), dimensions=2, window=4)
    index = PassageIndex(spark, f"{tmp_path}/passages", encoder)
    index.add(make_notes_df(spark, "cough", "and " * 20 + "pyrexia"))
    retrieved_df = index.retrieve(make_questions_df(spark, "fever"), 2)
    assert sorted(collect_tuples(retrieved_df, "rank", "admission_id", "cosine")) == [
        (1, 1, 1.0),
        (2, 0, 0.0),
    ]


@pytest.mark.parametrize(("masked", "calls"), [(True, 1), (False, 2)])
def test_onnx_encoder_batches_inference_calls(tmp_path, monkeypatch, masked, calls):
    write_toy_model(
        tmp_path, {"[UNK]": [9, 9], "fever": [1, 0], "cough": [0, 1]}, masked
    )
    original_run = onnxruntime.InferenceSession.run
    recorded_calls = []
    monkeypatch.setattr(
        onnxruntime.InferenceSession,
        "run",
        lambda *args: recorded_calls.append(1) or original_run(*args),
    )
    model = onnx_encoder(str(tmp_path), dimensions=2).load()
    assert model(["fever cough cough", "fever"] * 20).tolist() == [[1, 2], [1, 0]] * 20
    assert len(recorded_calls) == calls


def test_index_supports_custom_encoder_and_rejects_encoder_mismatch(spark, tmp_path):
    def count_letters(texts):
        return [[text.count("a"), text.count("b")] for text in texts]

    letter_encoder = Encoder("letters", lambda: count_letters, dimensions=2)
    index = PassageIndex(spark, str(tmp_path), letter_encoder).add(
        make_notes_df(spark, "aa", "bb", "ab")
    )
    retrieved_df = index.retrieve(make_questions_df(spark, "b", "..."), 5)
    assert sorted(collect_tuples(retrieved_df, "rank", "passage")) == [
        (1, "bb"),
        (2, "ab"),
        (3, "aa"),
    ]
    with pytest.raises(ValueError, match="encoded by letters"):
        PassageIndex(spark, str(tmp_path))


def test_interrupted_or_repeated_load_indexes_each_note_once(
    spark, tmp_path, stop_before_publishing
):
    notes_df = make_notes_df(spark, *"abcdef")
    index = PassageIndex(spark, str(tmp_path))
    index.add(notes_df.filter("admission_id < 4"))
    stop_before_publishing("vectors")
    with pytest.raises(InterruptedError):
        index.add(notes_df.filter("admission_id = 4"))
    index.add(notes_df.filter("admission_id = 5")).add(notes_df).add(notes_df)
    assert sorted(collect_tuples(index.passages(), "admission_id", "passage")) == list(
        enumerate("abcdef")
    )


def test_search_from_text_writes_vectors_and_topic_summaries(spark, tmp_path):
    labelled_rows = [
        (1, "dry cough", "lungs"),
        (2, "wet cough", "lungs"),
        (3, "sore knee", "legs"),
    ]
    labelled_rows.append((4, "", "legs"))
    corpus_df = create_df(
        spark, labelled_rows, "sentence_id bigint, text string, topic string"
    )
    questions_df = make_questions_df(spark, "wet cough")
    top_k_df = sentences.search_from_text(
        corpus_df, questions_df, HASHING_ENCODER, str(tmp_path), 2
    )
    (first_id, top_score), (second_id, _) = collect_tuples(
        top_k_df.orderBy("rank"), "sentence_id", "cosine"
    )
    assert (first_id, top_score, second_id) == (2, 1.0, 1)
    for name, expected_count in {
        "sentence_vectors": 3,
        "within_topics": 2,
        "across_topics": 1,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == expected_count


def test_answer_is_partial_unless_one_admission_covers_all_keywords(spark):
    questions_df = make_questions_df(
        spark, "Who had dry cough?", "cough and rash", "gout", "the"
    )
    notes_df = make_notes_df(
        spark, "Slept well. Dry cough at 37.2 degrees. Ate.", "Rash.", "Cough. Dry."
    )
    retrieved_df = passages.chunk_text(notes_df, "note").withColumns(
        {
            "rank": F.col("admission_id") + 1,
            "question_id": F.explode(F.lit([0, 1, 2, 3])),
        }
    )
    first_citation = 'Admission 0: "Dry cough at 37.2 degrees." [1]'
    answers_df = answers.generate_answers(retrieved_df, questions_df).orderBy(
        "question_id"
    )
    assert collect_tuples(answers_df, "match", "answer", "keyword_coverage") == [
        (
            "full",
            f'{first_citation} Admission 2: "Cough." [2] Admission 2: "Dry." [3]',
            1.0,
        ),
        ("partial", answers.PARTIAL_ANSWER % "rash" + first_citation, 0.5),
        *[("none", answers.NO_ANSWER, 0.0)] * 2,
    ]

    def uppercase_prompts(prompts):
        return [prompt.upper() for prompt in prompts]

    generated_df = answers.generate_answers(
        retrieved_df, questions_df, model=lambda: uppercase_prompts
    )
    answers_by_question = dict(collect_tuples(generated_df, "question_id", "answer"))
    assert (
        first_citation.upper() in answers_by_question[0]
        and answers_by_question[2] == answers.NO_ANSWER
    )


def test_text_search_results_match_question_topic(spark, tables):
    questions_df = read_table(spark, tables, "search_questions")
    questions_df = questions_df.selectExpr("question_id", "topic AS asked")
    results_df = queries.semantic_search_from_text(spark, tables).join(
        questions_df.dropna(), "question_id"
    )
    assert fraction_matching(results_df, "topic <=> asked") >= 0.5


def test_retrieved_passages_match_question_diagnosis_group(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    questions_df = (
        read_table(spark, data_dir, "search_questions")
        .select("question_id", "topic")
        .dropna()
    )
    retrieved_df = queries.retrieve_passages(spark, data_dir).join(
        questions_df, "question_id"
    )
    assert set(bag(retrieved_df, "question_id").values()) == {5}
    joined_df = retrieved_df.join(
        read_table(spark, data_dir, "admissions"), "admission_id"
    )
    assert fraction_matching(joined_df, "topic <=> diagnosis_group") >= 0.5


def test_every_cited_quote_appears_in_source_passage(spark, tables):
    citations_df = queries.answer_questions_with_citations(spark, tables).select(
        F.inline("citations")
    )
    joined_df = citations_df.join(
        queries.chunk_notes(spark, tables), list(passages.CITATION_COLUMNS), "left"
    )
    assert fraction_matching(joined_df, "contains(passage, quote) <=> true") == 1


def test_passage_similarity_is_higher_within_diagnosis_groups(spark, tables):
    admissions_df = read_table(spark, tables, "admissions").withColumnRenamed(
        "diagnosis_group", "topic"
    )
    embeddings_df = queries.embed_passages(spark, tables).join(
        admissions_df, "admission_id"
    )
    centroids_df = similarity.compute_topic_centroids(embeddings_df)
    mean_within, mean_across = (
        np.mean(collect_tuples(report_fn(centroids_df), "mean_cosine"))
        for report_fn in (similarity.within_topics, similarity.across_topics)
    )
    assert mean_within > mean_across


def test_ann_search_has_high_recall_against_exact_search(spark, tables):
    exact_kth_df = queries.semantic_top_k(spark, tables, 10).filter("rank = 10")
    thresholds_df = exact_kth_df.selectExpr("question_id", "cosine AS bar")
    results_df = queries.ann_search(spark, tables).join(thresholds_df, "question_id")
    assert set(bag(results_df, "question_id").values()) == {10}
    assert fraction_matching(results_df, "cosine >= bar") >= 0.9


def test_encoding_full_batch_stays_within_memory_limit(spark, monkeypatch):
    encode = capture_encoder_batch_fn(
        HASHING_ENCODER, make_questions_df(spark, "any"), monkeypatch
    )
    vectors = []
    batch = pa.array([" ".join(f"w{n + m}" for m in range(50)) for n in range(10_000)])
    assert measure_peak_memory_mb(lambda: vectors.extend(encode(batch))) < 30
    encoded, (encoded_tail,) = pa.concat_arrays(vectors), encode(batch[-3:])
    assert len(encoded) == len(batch) and encoded[-3:].equals(encoded_tail)
