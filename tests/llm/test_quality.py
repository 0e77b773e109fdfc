import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.quality import (
    STATISTICS,
    ClassGaussian,
    QualityModel,
    document_statistics,
    text_statistics,
)
from tests.llm.corpora import EDGE_CASE_DOCS, EDGE_CASE_ROWS, corpus, generate_text
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    text = "Buy buy buy now.\n\nAt 50% off\nAt 50% off"
    row = text_statistics(pa.array(["At", "", text, "off off"]))[2]
    raw_stats = dict(
        zip(STATISTICS, [*np.expm1(row[:4]), *np.sin(row[4:]) ** 2], strict=True)
    )
    assert raw_stats == pytest.approx(
        {
            "words": 10,
            "word_length": 2.9,
            "word_length_spread": np.std([len(word) for word in text.split()]),
            "words_per_line": 10 / 3,
            "short_words": 0.9,
            "repeated_words": 0.4,
            "doubled_words": 0.1,
            "repeated_word_pairs": 0.2,
            "commonest_word": 0.1,
            "words_in_repeated_lines": 0.3,
            "capitalised_words": 0.3,
            "sentence_ends": 0.1,
            "unfinished_lines": 2 / 3,
            "upper_case": 3 / 29,
            "digits": 4 / 29,
            "symbols": 2 / 29,
        }
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    unbatched_stats = np.vstack([text_statistics(pa.array([text])) for text in texts])
    assert np.array_equal(text_statistics(pa.array(texts)), unbatched_stats)
    assert not unbatched_stats[texts.index("")].any()


def test_cholesky_log_density_matches_inverse_covariance_formula():
    rows = np.random.default_rng(0).normal(size=(50, 6)) @ np.tri(6)
    mean = rows.mean(axis=0)
    covariance = np.cov(rows.T)
    distances = np.einsum(
        "ij,jk,ik->i", rows - mean, np.linalg.inv(covariance), rows - mean
    )
    expected = np.log(0.3) - np.linalg.slogdet(covariance)[1] / 2 - distances / 2
    assert ClassGaussian(0.3, mean, covariance).log_density(rows) == pytest.approx(
        expected
    )


def test_classifies_held_out_documents(spark, tables):
    labels_df = queries.read_corpus_table(spark, tables, "labels").dropna(
        subset="quality"
    )
    scored_df = (
        queries.quality_scores(spark, tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    quality, predicted = np.array(collect_tuples(scored_df, "quality", "predicted")).T
    assert (
        predicted[quality == 1].mean() > 0.95 and predicted[quality == 0].mean() < 0.1
    )


def test_model_fits_class_means_and_scores_edge_case_rows(spark):
    good_docs = [(100 + n, generate_text(n, 50 + n)) for n in range(60)]
    bad_docs = [(200 + n, generate_text(n, 50 + n, vocabulary=2)) for n in range(30)]
    labels = (
        [(n, 1) for n, _ in good_docs * 2]
        + [(n, 0) for n, _ in bad_docs]
        + [(2, None), (None, 0)]
    )
    stats_df = document_statistics(corpus(spark, good_docs + bad_docs + EDGE_CASE_ROWS))
    model = QualityModel.fit(stats_df, corpus(spark, labels, LABELS_SCHEMA))
    expected = text_statistics(pa.array([text for _, text in bad_docs])).mean(axis=0)
    assert model.bad.mean == pytest.approx(expected) and model.bad.prior == 31 / 92

    scores = collect_tuples(model.score(stats_df), "doc_id", "score")
    assert len(scores) == 90 + len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((score > 0.5) == (n < 200) for n, score in scores if 100 <= n < 300)


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(2, 1), (9, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    stats_df = document_statistics(corpus(spark, EDGE_CASE_ROWS))
    model = QualityModel.fit(stats_df, corpus(spark, labels, LABELS_SCHEMA))
    scores = [score for (score,) in collect_tuples(model.score(stats_df), "score")]
    assert scores == pytest.approx([expected] * len(EDGE_CASE_DOCS))
    assert collect_tuples(model.score(document_statistics(corpus(spark, [])))) == []
