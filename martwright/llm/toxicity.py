"""Score toxicity with exact k-nearest-neighbour search over labelled examples, by TF-IDF cosine.

Toxicity depends on a few words, so similarity over the full vocabulary would mostly reflect topic.
Feature selection therefore restricts the vectors to terms associated with the toxic label
(Yang and Pedersen, 1997). A term is a word or a word prefix, which matches inflected forms.
One extra feature counts all words, which down-weights an isolated match in a long text.

The nearest examples cast similarity-weighted votes, and a sigmoid fitted to leave-one-out votes
calibrates the result to a probability (Platt, 1999). The neighbours are also returned as evidence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.block_max import BlockMaxIndex
from martwright.llm.corpus import (
    Batches,
    select_valid_labels,
    sum_partition_vectors,
    select_texts,
    working_steps,
)
from martwright.llm.words import HashLookup, Words, mix64, run_indices, rebatch_by_bytes
from martwright.sources.scratch import materialize
from martwright.sources.sizes import repartition_small_input

_STEM_BYTES = (4, 5, 6, 7)
_MIN_EXAMPLES = 3
_MIN_ODDS_RATIO = 8
_COVERING_ROUNDS = 4
# Sum weights as fixed-point integers so the result does not depend on task order.
_WEIGHT_UNIT = 1 << 10
_DEDUP_SHINGLE_WORDS = 8
_VOTE_POWER = 2
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()})
)
_SCORES_SCHEMA = """
    doc_id long, score double, evidence array<struct<doc_id: long, label: int, cosine: double>>"""

SparseRow = tuple[np.ndarray, np.ndarray]


def _term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes for whole words, then for each prefix length."""
    lengths = words.ends - words.starts
    yield np.arange(len(lengths)), words.hashes()
    prefixes = words.load(words.starts, 8)
    for stem_bytes in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= stem_bytes)
        yield word_indices, mix64(
            prefixes[word_indices] << (64 - 8 * stem_bytes) | stem_bytes
        )


def term_counts(texts: pa.Array, vocabulary: HashLookup) -> list[SparseRow]:
    """Return each text's in-vocabulary term ids and counts. The last term counts all its words."""
    words = Words.folded(texts)
    num_terms = len(vocabulary.keys) + 1
    text_indices = run_indices(words.counts)
    flat_indices = [np.flatnonzero(words.counts) * num_terms + num_terms - 1]
    for word_indices, hashes in _term_hashes(words):
        positions, terms = vocabulary.find(hashes)
        flat_indices.append(text_indices[word_indices[positions]] * num_terms + terms)
    entries, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    terms, bounds = entries % num_terms, np.searchsorted(
        entries, np.arange(len(texts) + 1) * num_terms
    )
    counts[terms == num_terms - 1] = words.counts[words.counts > 0]
    return [(terms[start:end], counts[start:end]) for start, end in pairwise(bounds)]


def _near_duplicate_keys(batches: Batches) -> Batches:
    """Key each text by its minimum shingle hash (MinHash), which near-duplicates likely share."""
    for batch in rebatch_by_bytes(batches):
        shingle_sets = Words.folded(batch["text"]).shingle_sets(_DEDUP_SHINGLE_WORDS)
        keys = np.array(
            [hashes[0] if len(hashes) else 0 for hashes in shingle_sets], np.uint64
        )
        yield batch.select(["doc_id", "label"]).append_column(
            "key", pa.array(keys.view(np.int64))
        )


def _count_terms_by_label(batches: Batches) -> Batches:
    """Yield per-batch document frequency and summed sublinear TF for each label and term."""
    for batch, label in (
        (batch, label)
        for batch in rebatch_by_bytes(batches, size=4 << 20)
        for label in (0, 1)
    ):
        words = Words.folded(batch["text"].filter(batch["label"].to_numpy() == label))
        hashes_by_kind = [
            np.split(hashes, np.searchsorted(word_indices, words.bounds[1:-1]))
            for word_indices, hashes in _term_hashes(words)
        ]
        doc_terms = [
            np.unique(np.concatenate(doc_hashes), return_counts=True)
            for doc_hashes in zip(*hashes_by_kind)
        ]
        hashes, counts = map(np.concatenate, zip(*doc_terms))
        terms, doc_freqs = np.unique(hashes, return_counts=True)
        weights = doc_freqs * _WEIGHT_UNIT
        is_repeated = counts > 1
        log_weights = np.rint(_WEIGHT_UNIT * np.log(counts[is_repeated])).astype(
            np.int64
        )
        np.add.at(weights, np.searchsorted(terms, hashes[is_repeated]), log_weights)
        columns = [terms.view(np.int64), np.full(len(terms), label), doc_freqs, weights]
        yield pa.record_batch(columns, ["term", "label", "holders", "weight"])


def _term_totals(examples: DataFrame) -> DataFrame:
    """Aggregate each term's document frequency and weight for the clean and toxic classes."""
    partial_counts = examples.mapInArrow(
        _count_terms_by_label, "term long, label long, holders long, weight long"
    )
    aggregates = []
    for class_name, indicator in (
        ("clean", 1 - F.col("label")),
        ("toxic", F.col("label")),
    ):
        aggregates.append(
            F.sum(indicator * F.col("holders")).alias(f"{class_name}_holders")
        )
        aggregates.append(
            (F.sum(indicator * F.col("weight")) / _WEIGHT_UNIT).alias(class_name)
        )
    return partial_counts.groupBy("term").agg(*aggregates)


def _filter_uncovered_examples(
    examples: DataFrame, vocabulary: HashLookup
) -> DataFrame:
    def filter_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            doc_terms = term_counts(batch["text"], vocabulary)
            yield batch.filter([len(terms) <= 1 for terms, _ in doc_terms])

    return materialize(examples.mapInArrow(filter_batches, examples.schema))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts and drop near-duplicates.

    Without deduplication, every word of a repeated toxic text would appear to predict toxicity.
    """
    sampled_labels = (
        labels.join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample = texts.join(F.broadcast(materialize(sampled_labels)), "doc_id")
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    sample = sample.repartition(num_partitions, "doc_id").groupBy("doc_id", "label")
    sample = materialize(sample.agg(F.max("text").alias("text")))
    keyed = sample.mapInArrow(_near_duplicate_keys, "doc_id long, label int, key long")
    deduplicated_ids = (
        keyed.groupBy("key", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return sample.join(F.broadcast(materialize(deduplicated_ids)), "doc_id", "semi")


def _term_significance(toxic_fraction: float) -> Column:
    """Return the log-likelihood ratio of a term's per-class weights against the class priors."""
    toxic, clean = F.col("toxic"), F.col("clean")
    return sum(
        F.coalesce(observed * F.log(observed / ((toxic + clean) * prior)), F.lit(0.0))
        for observed, prior in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms significantly associated with toxicity, correcting for multiple comparisons.

    Common kinds of toxicity mask rare ones, such as those in an underrepresented language. So
    selection uses sequential covering: each round removes the toxic examples covered by the terms
    selected so far, and retests the rest against the clean examples.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    selected = np.empty(0, np.uint64)
    if len(class_counts) < 2:
        return selected
    has_min_support = F.col("clean_holders") + F.col("toxic_holders") >= _MIN_EXAMPLES
    has_min_odds_ratio = (
        F.col("toxic") * class_counts[0]
        >= _MIN_ODDS_RATIO * F.col("clean") * class_counts[1]
    )
    totals = candidates = materialize(_term_totals(examples).filter(has_min_support))
    threshold = math.log(candidates.count() + 1)
    uncovered = examples.filter(F.col("label") == 1)
    num_uncovered = class_counts[1]
    for round_number in range(1, _COVERING_ROUNDS + 1):
        significance = _term_significance(
            num_uncovered / (num_uncovered + class_counts[0])
        )
        significant_terms = totals.filter(
            has_min_support
            & (F.col("toxic_holders") > 1)
            & has_min_odds_ratio
            & (significance >= threshold)
        )
        top_terms = (
            significant_terms.orderBy(significance.desc(), "term")
            .limit(max_terms - len(selected))
            .toArrow()
        )
        selected = np.sort(
            np.concatenate([selected, top_terms["term"].to_numpy().view(np.uint64)])
        )
        if not len(top_terms) or round_number == _COVERING_ROUNDS:
            break
        uncovered = _filter_uncovered_examples(uncovered, HashLookup(selected))
        if not (num_uncovered := uncovered.count()):
            break
        toxic_totals = _term_totals(uncovered).select("term", "toxic_holders", "toxic")
        totals = candidates.select("term", "clean_holders", "clean").join(
            toxic_totals, "term"
        )
    return selected


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope and intercept from votes to log-odds using Newton's method on smoothed labels."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predictions = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predictions * (1 - predictions)) @ inputs + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (targets - predictions))
        coefficients += step / max(np.abs(step).max(), 1)
    return coefficients


class ExampleIndex:
    """In-memory index that tasks score against, built from example ids, labels and term counts."""

    def __init__(
        self, rows: list[dict], vocabulary: HashLookup, idf: np.ndarray, neighbours: int
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.neighbours = neighbours
        # Sort examples with the same terms into the same blocks to keep block-max bounds tight.
        rows = sorted(
            rows, key=lambda row: (not row["terms"], row["terms"], row["doc_id"])
        )
        self.ids = np.array([row["doc_id"] for row in rows], int)
        self.labels = np.array([row["label"] for row in rows], int)
        # Examples with no vocabulary term sort last and all tie, so only the first few can match.
        num_covered = sum(len(row["terms"]) > 1 for row in rows)
        vectors = [
            self.vector(np.array(row["terms"], int), np.array(row["counts"]))
            for row in rows[: num_covered + neighbours]
        ]
        terms, weights = map(
            np.concatenate, zip((np.empty(0, int), np.empty(0)), *vectors)
        )
        example_indices = run_indices(
            np.array([len(term_ids) for term_ids, _ in vectors], int)
        )
        self.index = BlockMaxIndex(example_indices, terms, weights, len(idf))

        votes = np.zeros(len(rows))
        for held_out in range(num_covered):
            matches, cosines = self.index.search(*vectors[held_out], neighbours + 1)
            others = np.flatnonzero(matches != held_out)[:neighbours]
            votes[held_out] = self._vote(matches[others], cosines[others])
        self.slope, self.intercept = (
            _platt_scaling(votes, self.labels) if rows else (0, -math.inf)
        )

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> SparseRow:
        """Return a text's term ids and L2-normalized TF-IDF weights, using sublinear TF."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / (math.sqrt(weights @ weights) or 1)

    def _vote(self, matches: np.ndarray, cosines: np.ndarray) -> float:
        """Return the weighted toxic fraction, adding one clean vote to discount distant matches."""
        weights = cosines**_VOTE_POWER
        return weights @ self.labels[matches] / (weights.sum() + 1)

    def score(self, batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            votes = np.zeros(len(batch))
            evidence = [[]] * len(batch)
            for i, (terms, counts) in enumerate(
                term_counts(batch["text"], self.vocabulary)
            ):
                if len(terms) > 1:
                    matches, cosines = self.index.search(
                        *self.vector(terms, counts), self.neighbours
                    )
                    votes[i] = self._vote(matches, cosines)
                    columns = self.ids[matches], self.labels[matches], cosines
                    evidence[i] = list(zip(*(column.tolist() for column in columns)))
            scores = _sigmoid(self.slope * votes + self.intercept)
            columns = [batch["doc_id"], scores, pa.array(evidence, _EVIDENCE_TYPE)]
            yield pa.record_batch(columns, ["doc_id", "score", "evidence"])


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: HashLookup
) -> np.ndarray:
    num_terms = len(vocabulary.keys) + 1

    def count_doc_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches):
            term_ids = [terms for terms, _ in term_counts(batch["text"], vocabulary)]
            yield np.append(
                np.bincount(np.concatenate(term_ids), minlength=num_terms), len(batch)
            )

    counts = sum_partition_vectors(texts, count_doc_frequencies, num_terms + 1)
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _vectorize_examples(examples: DataFrame, vocabulary: HashLookup) -> DataFrame:
    def count_terms(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            columns = zip(*term_counts(batch["text"], vocabulary))
            list_arrays = [pa.array(column, pa.list_(pa.int64())) for column in columns]
            names = ["doc_id", "label", "terms", "counts"]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *list_arrays], names
            )

    schema = "doc_id long, label int, terms array<long>, counts array<long>"
    return examples.mapInArrow(count_terms, schema)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer whose size is bounded by ``max_examples`` and ``max_terms``."""

    examples: ExampleIndex

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        neighbours: int = 10,
        max_examples: int = 20_000,
        max_terms: int = 4096,
    ) -> "ToxicityModel":
        """Fit on at most ``max_examples`` of the documents that ``labels`` marks 0 or 1.

        Examples are sampled by id hash, while document frequencies are computed over all of
        ``docs``. Null labels and labels without a document are ignored, and duplicate ids count
        once. With no examples all scores are 0; with a single class, all are biased towards it.
        """
        texts = select_texts(docs)
        with working_steps(docs.sparkSession):
            examples = _sample_examples(
                texts, select_valid_labels(labels, label), max_examples
            )
            vocabulary = HashLookup(_select_toxic_terms(examples, max_terms))
            idf = _inverse_document_frequencies(
                repartition_small_input(texts, "doc_id"), vocabulary
            )
            rows = _vectorize_examples(examples, vocabulary).toArrow().to_pylist()
        return cls(ExampleIndex(rows, vocabulary, idf, neighbours))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, evidence)`` for every row, based only on its text.

        ``evidence`` lists the nearest examples, nearest first, with ties in index order. A text
        with no vocabulary term, such as a null or empty one, has no evidence and gets the base
        rate of such examples. Duplicate rows get the same score. An empty corpus returns no rows.
        """
        return repartition_small_input(select_texts(docs), "doc_id").mapInArrow(
            self.examples.score, _SCORES_SCHEMA
        )
