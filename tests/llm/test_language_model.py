import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.llm import expected_sql, queries
from martwright.llm.gru import PackedSequences, Network, NetworkShape, exponentiate
from martwright.llm.language_model import LanguageModel, tokenize_documents
from martwright.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCS, EDGE_CASE_ROWS, corpus, split_words
from tests.support import assert_matches_sql, collect_tuples

TINY_SHAPE = NetworkShape(hidden=3, classes=2, class_size=3)


@pytest.fixture
def network():
    return Network(TINY_SHAPE, np.random.default_rng(0).normal(size=TINY_SHAPE.size))


def reference_forward_pass(network, sequence):
    """Compute the log-likelihood with the standard GRU equations, one symbol at a time."""
    w = network.weights
    state = np.zeros(TINY_SHAPE.hidden)
    prev_symbol = TINY_SHAPE.symbols
    log_likelihood = 0
    for symbol in sequence:
        input_proj = np.split(w.from_input @ [*w.embedding[:, prev_symbol], 1], 3)
        hidden_proj = np.split(w.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[i] + hidden_proj[i]))) for i in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_SHAPE.class_size)
        for layer, target in (
            (w.to_class, class_id),
            (w.to_member[class_id], member_id),
        ):
            exp_logits = np.exp(layer @ [*state, 1])
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
        prev_symbol = symbol
    return log_likelihood


@pytest.mark.parametrize("steps", [1, 4, 1000])
def test_state_is_carried_across_windows_but_not_across_texts(network, steps):
    rng = np.random.default_rng(1)
    sequences = [rng.integers(0, 6, length) for length in (1, 40, 7, 3, 3, 19, 1, 12)]
    lengths = np.array([len(seq) for seq in sequences])
    actual = network.log_likelihoods(np.concatenate(sequences), lengths, steps)
    assert actual == pytest.approx(
        [reference_forward_pass(network, seq) for seq in sequences]
    )


def test_float32_exp_is_accurate_to_five_decimals_for_non_positive_inputs():
    values = -np.concatenate(
        [np.linspace(0, 100, 100_001), np.geomspace(1e-9, 1e9, 1000)]
    )
    actual = exponentiate(values.astype(np.float32))
    assert np.abs(actual - np.exp(values)).max() < 1e-5
    assert actual[0] == 1 and actual.min() >= 0


def test_float32_scores_match_reference_forward_pass(network):
    sequence = np.random.default_rng(3).integers(0, 6, 2000)
    float32_network = Network(TINY_SHAPE, network.flat.astype(np.float32))
    (actual,) = float32_network.log_likelihoods(sequence, np.array([len(sequence)]), 16)
    assert actual == pytest.approx(reference_forward_pass(network, sequence), rel=1e-6)


def test_fixed_length_sequence_probabilities_sum_to_one(network):
    all_sequences = np.array(list(product(range(6), repeat=3)))
    scores = network.log_likelihoods(
        all_sequences.ravel(), np.full(len(all_sequences), 3), 2
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    packed = PackedSequences(
        rng.integers(0, 6, 19), np.array([10, 7, 2]), 2, TINY_SHAPE.symbols
    )
    window = list(packed.windows(5))[1]
    state = rng.normal(size=(3, 2))
    assert not window.carried.all() and (window.targets < 0).any()

    def compute_loss(delta):
        return Network(TINY_SHAPE, network.flat + delta).backpropagate(window, state)[0]

    numerical_grads = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(TINY_SHAPE.size)
    ]
    assert network.backpropagate(window, state)[1] == pytest.approx(
        numerical_grads, abs=1e-6
    )


def test_baseline_matches_sql_and_network_outperforms_it_on_held_out_docs(
    spark, tables, tmp_path
):
    documents = pq.read_table(f"{tables}/documents.parquet")
    held_out_mask = [
        zlib.crc32(str(n).encode()) % 10 == 0 for n in documents["doc_id"].to_pylist()
    ]
    pq.write_table(documents, tmp_path / "documents.parquet")
    folds = pa.table({"doc_id": documents["doc_id"], "held_out": held_out_mask})
    pq.write_table(folds, tmp_path / "folds.parquet")

    scores_df = materialize(queries.language_model_scores(spark, tables))
    assert_matches_sql(
        scores_df.drop("score"), expected_sql.WORD_COUNT_SCORES, tmp_path
    )
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scores_df.filter("held_out").agg(gain_per_token).first()[0] > 0.1


def test_multi_block_training_learns_word_order_and_scores_new_corpus(spark):
    cycle = "red green blue cyan pink".split()
    train_rows = [(n, " ".join((cycle * 12)[n % 5 :])) for n in range(900)]
    blocks_df = tokenize_documents(corpus(spark, train_rows), block_bytes=20_000)
    assert blocks_df.count() > 8
    model = LanguageModel.fit(blocks_df, NetworkShape(8, 4, 4))
    eval_rows = [(1, " ".join(cycle * 4).upper()), (2, " ".join(cycle[::-1] * 4))]
    forward, backward = sorted(
        model.score(tokenize_documents(corpus(spark, eval_rows))).collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score + 5 and backward.score < backward.base_score
    )


@pytest.mark.parametrize("trains", [True, False])
def test_edge_case_rows_get_finite_scores_with_and_without_training(spark, trains):
    blocks_df = tokenize_documents(corpus(spark, EDGE_CASE_ROWS), F.lit(trains))
    scores = (
        LanguageModel.fit(blocks_df, TINY_SHAPE, window=64).score(blocks_df).collect()
    )
    token_counts = [
        (doc_id, len(split_words(text)) + 1) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sorted((row.doc_id, row.n_tokens) for row in scores) == token_counts
    for row in scores:
        assert row.train_tokens == trains * sum(count for _, count in token_counts)
        assert row.n_known == trains * row.n_tokens
        assert -math.inf < row.score < 0 and -math.inf < row.base_score <= 0


def test_empty_corpus(spark):
    blocks_df = tokenize_documents(corpus(spark, []))
    assert collect_tuples(LanguageModel.fit(blocks_df).score(blocks_df)) == []
