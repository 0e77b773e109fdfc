"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

The features are surface statistics of each text, transformed to be roughly normal. Good and bad
texts are each modelled by a separate Gaussian. This suits the task because good texts cluster
together while bad ones deviate in any direction, so the classes are not linearly separable.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.corpus import Batches, select_valid_labels, select_texts
from martwright.llm.words import (
    Words,
    run_start_mask,
    mix64,
    run_indices,
    rebatch_by_bytes,
)
from martwright.operators.matrices import as_column
from martwright.sources.sizes import repartition_small_input

STATISTICS = (
    "words",
    "word_length",
    "word_length_spread",
    "words_per_line",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_word_pairs",
    "commonest_word",
    "words_in_repeated_lines",
    "capitalised_words",
    "sentence_ends",
    "unfinished_lines",
    "upper_case",
    "digits",
    "symbols",
)

_SENTENCE_ENDS = ".!?"
_PROSE_MARKS = ".,!?;:'\"-()"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)
_SHORT_WORD_BYTES = 3


def _char_mask(values: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(value) in characters for value in range(256))
    return np.frombuffer(values.tobytes().translate(table), bool)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text, as log1p of sizes and arcsine square roots of proportions."""
    words, num_texts = Words(texts), len(texts)
    word_rows = run_indices(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    row_bits = num_texts.bit_length()

    def sum_per_text(
        values: np.ndarray, row_indices: np.ndarray = word_rows
    ) -> np.ndarray:
        return np.bincount(row_indices, values, num_texts)

    def make_sort_keys(
        values: np.ndarray, row_indices: np.ndarray = word_rows
    ) -> np.ndarray:
        """Prefix each hash with its text's row index so that sorting keeps them grouped by text."""
        return row_indices.view(np.uint64) << (64 - row_bits) | values >> row_bits

    def count_chars(characters: str) -> np.ndarray:
        positions = np.flatnonzero(_char_mask(words.data, characters))
        return np.diff(np.searchsorted(positions, words.offsets))

    num_words = np.maximum(words.counts, 1)
    num_bytes = np.maximum(sum_per_text(lengths), 1)
    mean_length = sum_per_text(lengths) / num_words
    std_length = np.sqrt(
        np.maximum(sum_per_text(lengths**2) / num_words - mean_length**2, 0)
    )

    is_new_word = run_start_mask(np.sort(make_sort_keys(hashes)))
    run_starts = np.flatnonzero(is_new_word)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_repeats,
        word_rows[run_starts],
        np.diff(run_starts, append=len(word_rows)) - 1,
    )
    prev_hashes = np.where(run_start_mask(word_rows), 0, np.roll(hashes, 1))
    is_new_bigram = run_start_mask(np.sort(make_sort_keys(mix64(prev_hashes) + hashes)))

    line_breaks = np.flatnonzero(
        np.frombuffer(b"\n".join([b"", *words.raw]), np.uint8) == ord("\n")
    )
    line_bounds = np.unique(
        np.append(np.searchsorted(words.starts, line_breaks), len(word_rows))
    )
    line_rows = word_rows[line_bounds[:-1]]
    words_per_line = np.diff(line_bounds)
    line_keys = make_sort_keys(np.add.reduceat(hashes, line_bounds[:-1]), line_rows)
    line_order = np.argsort(line_keys)
    num_lines = np.maximum(np.bincount(line_rows, minlength=num_texts), 1)
    ends_sentence = _char_mask(words.data[words.ends - 1], _SENTENCE_ENDS)

    sizes = [words.counts, mean_length, std_length, words.counts / num_lines]
    proportions = [
        sum_per_text(lengths <= _SHORT_WORD_BYTES) / num_words,
        sum_per_text(~is_new_word) / num_words,
        sum_per_text(prev_hashes == hashes) / num_words,
        sum_per_text(~is_new_bigram) / num_words,
        max_repeats / num_words,
        sum_per_text(
            words_per_line[line_order] * ~run_start_mask(line_keys[line_order]),
            line_rows,
        )
        / num_words,
        sum_per_text(_char_mask(words.data[words.starts], string.ascii_uppercase))
        / num_words,
        sum_per_text(ends_sentence) / num_words,
        sum_per_text(~ends_sentence[line_bounds[1:] - 1], line_rows) / num_lines,
        count_chars(string.ascii_uppercase) / num_bytes,
        count_chars(string.digits) / num_bytes,
        count_chars(_SYMBOLS) / num_bytes,
    ]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(proportions))]).T


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` for every row. A null text, or one without words, has all zeros."""

    def compute_statistics(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            statistics = as_column(text_statistics(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = repartition_small_input(select_texts(docs), "doc_id")
    return texts.mapInArrow(compute_statistics, "doc_id long, statistics array<double>")


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _moments(batches: Batches) -> Batches:
    """Sum the outer products of the ``[1, *statistics]`` vectors for each label."""
    sums = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.column_stack([np.ones(len(batch)), _as_matrix(batch)])
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            sums[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


@dataclass(frozen=True)
class ClassGaussian:
    """The prior and multivariate normal feature distribution of one document class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for i, factors in enumerate(self.cholesky):
            whitened[i] = (whitened[i] - factors[:i] @ whitened[:i]) / factors[i]
        mahalanobis = (whitened**2).sum(axis=0)
        return (
            np.log(self.prior)
            - np.log(self.cholesky.diagonal()).sum()
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier with one Gaussian each for bad and good documents."""

    bad: ClassGaussian
    good: ClassGaussian

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        pooling: float = 0.02,
        ridge: float = 0.05,
    ) -> "QualityModel":
        """Fit to the ``document_statistics`` of all rows labelled 0 or 1 in ``labels``.

        Each class's covariance is shrunk by ``pooling`` toward the pooled covariance, and by
        ``ridge`` toward the diagonal of the overall variances, with more shrinkage for small
        classes. Null labels and labels without a matching document are ignored. If either class is
        empty, every text gets the same score: the smoothed proportion of good documents, which is
        0.5 when there are no labels.
        """
        labelled = statistics.join(select_valid_labels(labels, label_col), "doc_id")
        partial_moments = labelled.mapInArrow(_moments, "cell long, value double")
        moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for cell, value in partial_moments.groupBy("cell").sum("value").collect():
            moments.flat[cell] = value

        def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            means = sums / max(sums[0, 0], 1)
            return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])

        total_moments = moments.sum(axis=0)
        priors = (moments[:, 0, 0] + 1) / (total_moments[0, 0] + 2)
        if not moments[:, 0, 0].all():
            moments[:] = total_moments
        counts = moments[:, 0, 0]
        class_params = [mean_and_covariance(sums) for sums in moments]
        pooled = sum(
            prior * covariance for prior, (_, covariance) in zip(priors, class_params)
        )
        variances = np.diag(
            np.maximum(mean_and_covariance(total_moments)[1].diagonal(), 1e-4)
        )

        def shrink_covariance(covariance: np.ndarray, count: float) -> np.ndarray:
            shrinkage = max(ridge, len(STATISTICS) / (len(STATISTICS) + count))
            return (1 - shrinkage) * (
                (1 - pooling) * covariance + pooling * pooled
            ) + shrinkage * variances

        return cls(
            *(
                ClassGaussian(prior, mean, shrink_covariance(covariance, count))
                for prior, count, (mean, covariance) in zip(
                    priors, counts, class_params
                )
            )
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of good versus bad for each row of ``features``."""
        return self.good.log_density(features) - self.bad.log_density(features)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, log_odds)`` per ``document_statistics`` row, keeping duplicates."""

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                log_odds = self.log_odds(_as_matrix(batch))
                score = np.exp(-np.logaddexp(0, -log_odds))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": score, "log_odds": log_odds}
                )

        return statistics.mapInArrow(
            score_batches, "doc_id long, score double, log_odds double"
        )
