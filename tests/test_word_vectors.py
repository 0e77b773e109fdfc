"""Test the learned and distilled encoders against NumPy. The sample sentences are synthetic."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.plans.search import queries, sentences, word_vectors
from martwright.plans.search.keywords import STOP_WORDS
from martwright.plans.search.word_vectors import WordVectors
from martwright.sources.literals import create_df
from tests.memory import measure_peak_memory_mb, capture_encoder_batch_fn
from tests.samples import brute_force_cosine_similarity
from tests.support import collect_tuples

CORPUS = [
    f"{word} {context}."
    for synonyms, contexts in (
        (
            ["fever", "pyrexia"],
            ["with chills at night", "fell after cooling", "and sweating"],
        ),
        (["fracture", "break"], ["seen on x ray", "set in plaster", "of the wrist"]),
    )
    for word in synonyms
    for context in contexts
]


def tokenize(text) -> list[str]:
    return [token.lower() for token in re.findall(r"[^\W_]+", text or "")]


def read_rows_with_valid_vectors(data_dir, table_name) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    vectors = (np.array(row["embedding"] or [], float) for row in rows)
    return [
        row for row, v in zip(rows, vectors) if len(v) == 384 and np.isfinite(v).all()
    ]


def test_learned_encoder_finds_synonyms_regardless_of_execution_strategy(
    spark, tmp_path, monkeypatch
):
    corpus_df = create_df(
        spark, enumerate([*CORPUS, None]), "sentence_id bigint, text string"
    )
    encoder = word_vectors.train_word_vectors(corpus_df, f"{tmp_path}/first")
    assert (
        word_vectors.train_word_vectors(
            corpus_df.repartition(3), f"{tmp_path}/again"
        ).name
        == encoder.name
    )

    texts = ["Fever again", "Pyrexia", "a break", "unheard"]
    candidates_df = create_df(
        spark, enumerate(texts), "sentence_id bigint, text string"
    )
    questions_df = create_df(
        spark, [(1, "Who had FEVER?"), (2, "the")], "question_id bigint, text string"
    )
    results = sorted(
        collect_tuples(
            sentences.search_paraphrases(questions_df, candidates_df, encoder, 5)
        )
    )
    assert len(results) == 3 and results[0][2:] == (1, pytest.approx(1), "Pyrexia")
    assert results[1][3] < 0.3

    monkeypatch.setattr(word_vectors, "MOST_SENT_TOKENS", 3)
    join_encoder = WordVectors.load(spark, f"{tmp_path}/first")
    assert (
        sorted(
            collect_tuples(
                sentences.search_paraphrases(
                    questions_df, candidates_df, join_encoder, 5
                )
            )
        )
        == results
    )


def test_paraphrases_share_no_keywords_and_score_above_topic_median(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matches_by_question = defaultdict(list)
    for question, sentence_id in collect_tuples(
        queries.learn_paraphrase_encoder(spark, data_dir), "question_id", "sentence_id"
    ):
        matches_by_question[question].append(sentence_id)
    corpus = [
        row
        for row in read_rows_with_valid_vectors(data_dir, "topic_sentences")
        if any(row["embedding"])
    ]
    vectors = np.array([row["embedding"] for row in corpus])
    token_sets = [set(tokenize(row["text"])) for row in corpus]
    on_topic, above_median = [], []
    for question in read_rows_with_valid_vectors(data_dir, "search_questions"):
        keywords = set(tokenize(question["text"])) - set(STOP_WORDS)
        assert len(matches_by_question[question["question_id"]]) == (
            5 if keywords else 0
        )
        is_retrieved = np.isin(
            [row["sentence_id"] for row in corpus],
            matches_by_question[question["question_id"]],
        )
        is_eligible = np.array(
            [bool(tokens) and not tokens & keywords for tokens in token_sets]
        )
        assert is_eligible[is_retrieved].all()
        if question["topic"] and any(question["embedding"]):
            is_same_topic = np.array(
                [row["topic"] == question["topic"] for row in corpus]
            )
            (reference_scores,) = brute_force_cosine_similarity(
                np.array([question["embedding"]]), vectors
            )
            on_topic.extend(is_same_topic[is_retrieved])
            above_median.extend(
                reference_scores[is_retrieved]
                > np.median(reference_scores[is_eligible & is_same_topic])
            )
    assert np.mean(on_topic) >= 0.8 and np.mean(above_median) >= 0.8


def test_incremental_index_meets_recall_target_after_each_load(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    embeddings_by_token = defaultdict(list)
    for row in (corpus := read_rows_with_valid_vectors(data_dir, "topic_sentences")):
        for token in set(tokenize(row["text"])):
            embeddings_by_token[token].append(row["embedding"])
    global_mean = np.mean([row["embedding"] for row in corpus], axis=0)
    token_vectors = {
        token: np.mean(embeddings, axis=0) - global_mean
        for token, embeddings in embeddings_by_token.items()
    }

    def encode_texts(rows) -> dict:
        summed_vectors = {
            key: sum(token_vectors.get(t, 0) for t in tokenize(text))
            for key, text in rows
        }
        return {key: vector for key, vector in summed_vectors.items() if np.any(vector)}

    notes_df = spark.read.parquet(f"{data_dir}/admissions.parquet")
    chunks = queries.chunk_notes(spark, data_dir).join(notes_df, "admission_id")
    chunks = collect_tuples(
        chunks, "admission_id", "word_offset", "passage", "note_finalised_at"
    )
    questions = spark.read.parquet(f"{data_dir}/search_questions.parquet")
    questions = encode_texts(collect_tuples(questions, "question_id", "text"))
    results = sorted(collect_tuples(queries.grow_passage_index(spark, data_dir)))
    for load_number, cutoff in enumerate([*queries.LOAD_STARTS, None], 1):
        passage_vectors = encode_texts(
            (row[:3], row[2]) for row in chunks if not cutoff or row[3] < cutoff
        )
        scores = dict(
            zip(
                questions,
                brute_force_cosine_similarity(
                    *(np.array([*v.values()]) for v in (questions, passage_vectors))
                ),
            )
        )
        load_results, in_top_k = [row for row in results if row[0] == load_number], []
        assert [row[1:3] for row in load_results] == list(
            product(sorted(questions), range(1, 6))
        )
        for _, question_id, _, *passage_key, cosine, index_size in load_results:
            expected_cosine = scores[question_id][
                list(passage_vectors).index(tuple(passage_key))
            ]
            assert (cosine, index_size) == (
                pytest.approx(expected_cosine, abs=1e-5),
                len(passage_vectors),
            )
            in_top_k.append(expected_cosine >= np.sort(scores[question_id])[-5])
        assert np.mean(in_top_k) >= 0.9


def test_full_batch_passage_encoding_uses_bounded_memory(spark, monkeypatch):
    basis_vectors = np.eye(384)[:7]
    vocab_rows = [(f"w{n}", vector.tolist()) for n, vector in enumerate(basis_vectors)]
    vocab_df = create_df(spark, vocab_rows, "token string, embedding array<float>")
    encode_batch = capture_encoder_batch_fn(
        WordVectors("axes", vocab_df), vocab_df.selectExpr("token AS text"), monkeypatch
    )
    batch = pa.array([[f"w{n % 7}"] * 100 for n in range(10_000)])
    output_arrays = []
    assert (
        measure_peak_memory_mb(lambda: output_arrays.extend(encode_batch(batch))) < 30
    )
    embeddings = pa.concat_arrays(output_arrays).flatten().to_numpy().reshape(-1, 384)
    assert np.array_equal(embeddings, basis_vectors[np.arange(10_000) % 7])
