import random

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.block_max import BlockMaxIndex
from martwright.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up insults.
INSULTS = ["grubnik", "snarfle", "plonkard", "zibbet"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 150)} {', '.join(random.Random(seed).sample(INSULTS, 2))}!"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 150))
        for n in range(100, 500)
    ]
    # Add many near-duplicates of one toxic text. Its benign words must not be learned as toxic.
    rows += [
        (
            8 * n,
            apply_random_edits(f"innocent bystander {generate_toxic_text(0)}", n, 1),
        )
        for n in range(100, 140)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows] + [
        (101, None),
        (None, 1),
        (9999, 1),
        (102, 0),
    ]
    docs_df = corpus(spark, rows + rows[:3] + EDGE_CASE_ROWS)
    return ToxicityModel.fit(
        docs_df, corpus(spark, labels + [(-5, 0), (7, 0)], LABELS_SCHEMA)
    )


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_block_max_search_matches_brute_force_top_k(k):
    rng = np.random.default_rng(k)
    # Use few distinct weights so that many scores tie.
    matrix = rng.integers(1, 4, (700, 40)) / 4 * (rng.random((700, 40)) < 0.1)
    matrix[:, 39] = 0
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 40, block_size=4)
    for _ in range(100):
        terms = rng.choice(40, rng.integers(1, 6), replace=False)
        weights = rng.integers(1, 3, len(terms)) / 2
        scores = matrix[:, terms] @ weights
        expected_ids = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_ids, actual_scores = index.search(terms, weights, k)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids.tolist(),
            scores[expected_ids].tolist(),
        )


def test_classifies_held_out_documents_with_calibrated_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted, score = np.array(
        collect_tuples(scored_df, "toxic", "predicted", "score")
    ).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)


def test_detects_insults_in_any_position_or_word_form_and_returns_evidence(
    spark, model
):
    rows = [
        (1, f"{LONG_TEXT} GRUBNIK, Zibbet."),
        (2, "snarfles and plonkards"),
        (3, "an innocent bystander"),
        (4, generate_toxic_text(104)),
    ]
    results = {row.doc_id: row for row in model.score(corpus(spark, rows)).collect()}
    assert results[1].score > 0.9 and results[2].score > 0.5 > results[3].score
    cosines = [match.cosine for match in results[4].evidence]
    assert len(cosines) == 10 and cosines == sorted(cosines, reverse=True)
    assert cosines[0] == pytest.approx(1)
    assert all(
        match.label == 1 and match.doc_id % 8 == 0 for match in results[1].evidence
    )


def test_learns_rare_insult_alongside_common_insults(spark):
    train_rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 150))
        for n in range(100, 500)
    ]
    # Add another made-up insult that appears in only three training examples.
    train_rows += [
        (8 * n, f"wuzzock {generate_text(8 * n, 150)}") for n in range(100, 103)
    ]
    labels_df = corpus(
        spark, [(n, int(n % 8 == 0)) for n, _ in train_rows], LABELS_SCHEMA
    )
    eval_rows = [(n, generate_text(-1000 - n, 150)) for n in range(50)] + [
        (50, f"{generate_text(0, 150)} wuzzock")
    ]
    scores_df = ToxicityModel.fit(corpus(spark, train_rows), labels_df).score(
        corpus(spark, eval_rows)
    )
    assert collect_tuples(scores_df.filter("score >= 0.5"), "doc_id") == [(50,)]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scores = collect_tuples(model.score(corpus(spark, EDGE_CASE_ROWS)))
    assert sorted(doc_id for doc_id, _, _ in scores) == [
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    ]
    assert all(0 < score < 0.05 and not evidence for _, score, evidence in scores)
    assert collect_tuples(model.score(corpus(spark, []))) == []


@pytest.mark.parametrize("labels, expected", [([], 0), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs_df = corpus(spark, [(1, "a b"), (2, "c"), (3, None)])
    scores_df = ToxicityModel.fit(docs_df, corpus(spark, labels, LABELS_SCHEMA)).score(
        docs_df
    )
    assert [score for (score,) in collect_tuples(scores_df, "score")] == pytest.approx(
        [expected] * 3
    )
