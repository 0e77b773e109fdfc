"""Encoders trained on a corpus that embed a text as the normalised sum of its token vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import split_sentences, tokens
from martwright.functions.vectors import DIMENSIONS
from martwright.operators.joins import skew_join
from martwright.operators.matrices import (
    EMBEDDING,
    as_column,
    as_matrix,
    split_batches,
    sparse_product,
    normalize_rows,
)
from martwright.sources.literals import create_df
from martwright.sources.outputs import write_once
from martwright.sources.scratch import checkpoint, materialize

# Largest vocabulary (25 MB) shipped to every task in the UDF closure. Larger ones use a join.
MOST_SENT_TOKENS = 16_384

_TEXT_BATCH_SIZE = 512
_TOKEN_BATCH_SIZE = 1024

# Spark requires this exact type hint to detect a grouped function that takes a batch iterator.
GroupKey = Tuple[pa.Scalar, ...]

_WORD_VECTOR_SCHEMA = f"token string, {EMBEDDING} array<float>"
_WEIGHTED_SUM_SCHEMA = f"weight double, {EMBEDDING} array<double>"


def _compute_weighted_sums(df: DataFrame, key: str) -> DataFrame:
    """Sum ``weight`` and ``weight * embedding``, grouped by the string column ``key``."""

    def sum_group(
        group_key: GroupKey, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total_weight, weighted_sum = 0.0, 0.0
        for batch in split_batches(batches):
            weights = batch["weight"].to_numpy()
            total_weight = total_weight + weights.sum()
            weighted_sum = weighted_sum + weights @ as_matrix(batch)
        yield pa.record_batch(
            [list(group_key), [total_weight], [weighted_sum]],
            [key, "weight", EMBEDDING],
        )

    return df.groupBy(key).applyInArrow(
        sum_group, f"{key} string, {_WEIGHTED_SUM_SCHEMA}"
    )


def _l2_normalize(vectors: pa.Array) -> pa.Array:
    return as_column(
        normalize_rows(as_matrix(pa.table({EMBEDDING: vectors}))).astype(np.float32)
    )


@dataclass(frozen=True)
class WordVectors:
    """A saved table of ``token`` and ``embedding``, whose ``name`` ends in a content hash.

    A drop-in replacement for ``Encoder``. Out-of-vocabulary tokens are ignored.
    """

    name: str
    words: DataFrame

    @classmethod
    def save(cls, words: DataFrame, kind: str, folder: str) -> Self:
        """Write the vectors and encoder name to a new folder and return the reloaded encoder."""
        spark = words.sparkSession
        float_vectors = words.select("token", F.col(EMBEDDING).cast("array<float>"))
        written = write_once(float_vectors, f"{folder}/words")
        digest = written.agg(F.hex(F.bit_xor(F.xxhash64("token", EMBEDDING)))).first()[
            0
        ]
        write_once(
            create_df(spark, [(f"{kind}-{digest}",)], "name string"),
            f"{folder}/identity",
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an encoder written by ``save``."""
        name = spark.read.schema("name string").parquet(f"{folder}/identity").first()[0]
        return cls(
            name, spark.read.schema(_WORD_VECTOR_SCHEMA).parquet(f"{folder}/words")
        )

    @cached_property
    def _first_words(self) -> pa.Table:
        return self.words.limit(MOST_SENT_TOKENS + 1).toArrow()

    def embed(self, df: DataFrame, text: str) -> DataFrame:
        """Set ``embedding`` to the L2-normalised sum of the token vectors for column ``text``."""
        if self._first_words.num_rows > MOST_SENT_TOKENS:
            return self._embed_by_join(df, text)
        vocabulary = self._first_words["token"].combine_chunks()
        vectors = (
            as_matrix(self._first_words).astype(np.float32).reshape(-1, DIMENSIONS)
        )

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_batches(batches, _TEXT_BATCH_SIZE):
                token_ids = (
                    pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
                )
                row_indices = pc.list_parent_indices(texts).to_numpy()
                in_vocabulary = token_ids >= 0
                sums = sparse_product(
                    row_indices[in_vocabulary],
                    token_ids[in_vocabulary],
                    1.0,
                    vectors,
                    len(texts),
                )
                yield as_column(normalize_rows(sums).astype(np.float32))

        return df.withColumn(EMBEDDING, encode(tokens(F.col(text))))

    def _embed_by_join(self, df: DataFrame, text: str) -> DataFrame:
        with_text_hash = df.drop(EMBEDDING).withColumn("_text", F.sha2(text, 256))
        texts = with_text_hash.select("_text", text).distinct()
        text_tokens = texts.select(
            "_text", F.explode(tokens(F.col(text))).alias("token")
        )
        token_counts = materialize(
            text_tokens.groupBy("_text", "token").agg(F.count("*").alias("weight"))
        )
        sums = _compute_weighted_sums(
            skew_join(token_counts, self.words, ["token"]), "_text"
        )
        unit_vector = F.arrow_udf(_l2_normalize, "array<float>")(EMBEDDING).alias(
            EMBEDDING
        )
        encoded = skew_join(
            with_text_hash, sums.select("_text", unit_vector), ["_text"], "left"
        )
        zero_vector = F.array_repeat(F.lit(0.0).cast("float"), DIMENSIONS)
        return encoded.withColumn(EMBEDDING, F.coalesce(EMBEDDING, zero_vector)).drop(
            "_text"
        )


def _compute_token_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_tokens = batch["tokens"].flatten().dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        row_indices = pc.list_parent_indices(batch["tokens"]).to_numpy()
        counts = np.bincount(token_ids).astype(np.float64)
        vectors = np.asarray(batch[EMBEDDING].flatten()).reshape(batch.num_rows, -1)
        for start in range(0, len(counts), _TOKEN_BATCH_SIZE):
            token_slice = slice(start, start + _TOKEN_BATCH_SIZE)
            in_slice = (token_ids >= start) & (token_ids < token_slice.stop)
            weights = counts[token_slice]
            sums = sparse_product(
                token_ids[in_slice] - start,
                row_indices[in_slice],
                1.0,
                vectors,
                len(weights),
            )
            columns = [
                encoded_tokens.dictionary[token_slice],
                weights,
                as_column(sums / weights[:, None]),
            ]
            yield pa.record_batch(columns, ["token", "weight", EMBEDDING])


def distil(sentences: DataFrame, folder: str) -> WordVectors:
    """Distil an external model's sentence embeddings into word vectors for encoding new texts.

    A token's vector is the mean ``embedding`` of the sentences that contain it, minus the global
    mean.
    """
    # Real tokens are never empty, so append "" to every sentence as a sentinel for global totals.
    distinct_tokens = F.coalesce(F.array_distinct(tokens(F.col("text"))), F.array())
    with_tokens = sentences.select(
        F.array_append(distinct_tokens, "").alias("tokens"), EMBEDDING
    )
    partial_means = with_tokens.mapInArrow(
        _compute_token_means, f"token string, {_WEIGHTED_SUM_SCHEMA}"
    )
    sums = checkpoint(_compute_weighted_sums(partial_means, "token"))
    num_sentences, global_sum = sums.filter("token = ''").drop("token").first() or (
        1,
        [0.0],
    )
    global_mean = F.lit(np.array(global_sum) / num_sentences)
    centred_mean = F.zip_with(
        EMBEDDING,
        global_mean,
        lambda token_sum, mean: token_sum / F.col("weight") - mean,
    )
    informative_tokens = sums.filter(F.col("weight") < num_sentences).withColumn(
        EMBEDDING, centred_mean
    )
    return WordVectors.save(informative_tokens, "distilled", folder)


def _compute_ppmi(texts: DataFrame, window_size: int) -> DataFrame:
    """Compute positive pointwise mutual information for tokens up to ``window_size`` apart."""
    sentences = texts.select(F.explode(split_sentences(F.col("text"))).alias("line"))
    token_positions = sentences.select(tokens(F.col("line")).alias("all")).select(
        "all", F.posexplode("all")
    )
    right_context = F.explode(
        F.slice("all", F.col("pos") + 2, F.lit(window_size))
    ).alias("next")
    by_pair = token_positions.select("col", right_context).groupBy(
        F.least("col", "next").alias("token"),
        F.greatest("col", "next").alias("context"),
    )
    pair_counts = materialize(by_pair.count())
    symmetric_counts = pair_counts.union(
        pair_counts.select("context", "token", "count")
    )
    marginals = materialize(
        symmetric_counts.groupBy("token").agg(F.sum("count").cast("double"))
    )
    total_count = 2.0 * (pair_counts.agg(F.sum("count")).first()[0] or 0)
    joined = skew_join(symmetric_counts, marginals.toDF("token", "of_token"), ["token"])
    joined = skew_join(
        joined,
        marginals.toDF("context", "of_context"),
        ["context"],
        counted_on=symmetric_counts,
    )
    pmi = F.log(
        F.col("count") * total_count / (F.col("of_token") * F.col("of_context"))
    )
    return joined.select("token", "context", pmi.alias("weight")).filter("weight > 0")


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 1/4096 so sums are exact and independent of task completion order."""
    return np.rint(values * 4096) / 4096


def _sum_contexts(
    token: GroupKey, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum = np.zeros(DIMENSIONS)
    for batch in batches:
        bits = np.unpackbits(batch["signs"].flatten().to_numpy().view(np.uint8))
        weighted_sum += _quantize(batch["weight"].to_numpy()) @ (
            bits.reshape(-1, DIMENSIONS) - 0.5
        )
    yield pa.record_batch({"token": list(token), EMBEDDING: [weighted_sum]})


def _damp_dominant_components(words: DataFrame) -> DataFrame:
    """Scale down the dominant components most words share so finer differences carry weight."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((DIMENSIONS, DIMENSIONS))
        for unit_vectors in (
            _quantize(normalize_rows(as_matrix(batch))) for batch in batches
        ):
            gram += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"slot": np.arange(gram.size), "total": gram.ravel()})

    gram_entries = (
        words.mapInArrow(compute_gram_matrix, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    moments = gram_entries.toArrow().sort_by("slot").column(1).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.resize(moments, (DIMENSIONS, DIMENSIONS))
    )
    damping = np.maximum(eigenvalues / (eigenvalues.mean() or 1), 1) ** -0.25
    damping_matrix = _quantize(eigenvectors * damping @ eigenvectors.T)

    @F.arrow_udf("array<double>")
    def apply_damping(vectors: pa.Array) -> pa.Array:
        return as_column(as_matrix(pa.table({EMBEDDING: vectors})) @ damping_matrix)

    return words.withColumn(EMBEDDING, apply_damping(EMBEDDING))


def train_word_vectors(
    texts: DataFrame, folder: str, window_size: int = 20
) -> WordVectors:
    """Train word vectors using only token co-occurrence in the ``text`` column.

    Uses random indexing: every token has a fixed pseudo-random index vector. A token's embedding
    sums the index vectors of the tokens within ``window_size`` of it in a sentence, weighted by
    PPMI (Levy and Goldberg, 2014). All texts and tokens are used, with no sampling or pruning.
    """
    signs = F.array(
        *(F.xxhash64("context", F.lit(salt)) for salt in range(DIMENSIONS // 64))
    )
    contexts = (
        _compute_ppmi(texts, window_size)
        .repartition("token")
        .withColumn("signs", signs)
    )
    schema = f"token string, {EMBEDDING} array<double>"
    words = checkpoint(contexts.groupBy("token").applyInArrow(_sum_contexts, schema))
    return WordVectors.save(_damp_dominant_components(words), "learned", folder)
