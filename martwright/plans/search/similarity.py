"""Cosine similarity of labelled sentences: pairwise, by topic, and against a question.

The mean cosine similarity over all pairs from two sets equals the dot product of their mean unit
vectors, so the topic reports aggregate vectors and avoid a cross join of the sentences.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.vectors import dot
from martwright.operators.matrices import (
    EMBEDDING,
    DECIMAL_PLACES,
    as_column,
    as_matrix,
    round_scores,
    sums_by_label,
    normalize_rows,
)
from martwright.operators.nearest import nearest_neighbours
from martwright.operators.numbering import number_rows
from martwright.operators.pairs import score_matrix, find_similar_pairs
from martwright.sources.scratch import materialize


def _compute_topic_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        topics = batch["topic"].dictionary_encode()
        unit_vectors = normalize_rows(as_matrix(batch))
        labels = topics.indices.to_numpy()
        num_topics = len(topics.dictionary)
        yield pa.record_batch(
            {
                "topic": topics.dictionary,
                "sentence_count": np.bincount(labels, minlength=num_topics),
                "directed": np.bincount(
                    labels[unit_vectors.any(axis=1)], minlength=num_topics
                ),
                "total": as_column(sums_by_label(unit_vectors, labels, num_topics)),
            }
        )


def compute_topic_centroids(sentences: DataFrame) -> DataFrame:
    """Compute each topic's mean unit vector, ``sentence_count`` and count of nonzero vectors."""
    partial_sums = (
        sentences.filter(F.col("topic").isNotNull())
        .select("topic", EMBEDDING)
        .mapInArrow(
            _compute_topic_partial_sums,
            "topic string, sentence_count bigint, directed bigint, total array<double>",
        )
    )
    by_dimension = (
        partial_sums.select("*", F.posexplode("total").alias("dimension", "value"))
        .groupBy("topic", "dimension")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("value", "sentence_count", "directed")
            )
        )
    )
    mean = (F.col("value") / F.col("sentence_count")).alias("mean")
    sorted_components = F.sort_array(F.collect_list(F.struct("dimension", mean)))
    by_topic = by_dimension.groupBy("topic", "sentence_count", "directed")
    return by_topic.agg(sorted_components["mean"].alias(EMBEDDING))


def within_topics(means: DataFrame) -> DataFrame:
    """Compute the mean pairwise cosine similarity within each topic, excluding self-pairs.

    The mean is null for a topic with a single sentence.
    """
    count = F.col("sentence_count").cast("double")
    centroid = F.col(EMBEDDING)
    # Subtract self-pairs: each nonzero vector contributes exactly 1.
    pairwise_sum = dot(centroid, centroid) * count * count - F.col("directed")
    mean_cosine = F.round(
        F.try_divide(pairwise_sum, count * (count - 1)), DECIMAL_PLACES
    )
    return means.select("topic", "sentence_count", mean_cosine.alias("mean_cosine"))


def across_topics(means: DataFrame) -> DataFrame:
    """Compute the mean cosine similarity between the sentences of each pair of topics."""
    dot_products = score_matrix(
        materialize(means.drop("directed")), "topic", normalise=False
    )
    return dot_products.filter(F.col("a.topic") != F.col("b.topic")).select(
        F.col("a.topic").alias("topic_a"),
        F.col("b.topic").alias("topic_b"),
        F.col("a.sentence_count").alias("count_a"),
        F.col("b.sentence_count").alias("count_b"),
        F.col("score").alias("mean_cosine"),
    )


def compute_similarity_matrix(texts: DataFrame, key: str) -> DataFrame:
    """Compute the full cosine similarity matrix of labelled texts, one row per ordered pair."""

    def build_entry(left: str, right: str) -> Column:
        return F.struct(
            F.col(left)[key].alias("id_a"),
            F.col(right)[key].alias("id_b"),
            F.col(left)["topic"].alias("topic_a"),
            F.col(right)["topic"].alias("topic_b"),
        )

    transposed_entry = F.when(F.col("a")[key] != F.col("b")[key], build_entry("b", "a"))
    symmetric_entries = F.array_compact(
        F.array(build_entry("a", "b"), transposed_entry)
    )
    triangular_scores = score_matrix(texts.select(key, "topic", EMBEDDING), key)
    return triangular_scores.select(
        F.inline(symmetric_entries), F.col("score").alias("cosine")
    )


def paraphrases(sentences: DataFrame, min_similarity: float) -> DataFrame:
    """Return all sentence pairs with a cosine similarity of at least ``min_similarity``."""
    vectors = sentences.select("sentence_id", "topic", EMBEDDING)
    return find_similar_pairs(vectors, "sentence_id", min_similarity).select(
        F.col("a.sentence_id").alias("id_a"),
        F.col("b.sentence_id").alias("id_b"),
        F.col("score").alias("cosine"),
        (F.col("a.topic") == F.col("b.topic")).eqNullSafe(True).alias("same_topic"),
    )


def find_top_k_sentences(
    sentences: DataFrame, questions: DataFrame, k: int
) -> DataFrame:
    """Return each question's ``k`` most similar sentences, breaking ties by lowest ID."""
    corpus = sentences.select("sentence_id", "topic", "text", EMBEDDING)
    matches = nearest_neighbours(corpus, ["sentence_id"], questions, "question_id", k)
    return matches.select(
        "question_id", "rank", "sentence_id", "cosine", "topic", "text"
    )


def rank_by_similarity(
    sentences: DataFrame, query_vector: Sequence[float]
) -> DataFrame:
    """Rank all sentences by descending cosine similarity to ``query_vector``."""
    unit_query = normalize_rows(np.array([query_vector], dtype=np.float64))[0]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = round_scores(normalize_rows(as_matrix(batch)) @ unit_query)
            yield batch.drop_columns(EMBEDDING).append_column(
                "cosine", pa.array(cosines)
            )

    vectors = sentences.select("sentence_id", "topic", EMBEDDING)
    scored = vectors.mapInArrow(
        score_batches, "sentence_id bigint, topic string, cosine double"
    )
    ranked = number_rows(materialize(scored), [F.desc("cosine"), "sentence_id"], "rank")
    return ranked.orderBy("rank")
