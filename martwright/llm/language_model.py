"""Score whole documents with a gated recurrent language model trained on the corpus itself.

The network predicts symbols. The most frequent words each have their own symbol. Other words are
hashed by prefix into shared symbols, whose probability is divided among them by exact word count.
The model therefore covers every word without collecting the vocabulary table to the driver.

Texts are tokenized once and stored in blocks. Each training round processes its blocks in parallel
and averages the resulting weights (McDonald et al., 2010). Every training token is used, and the
rounds grow eightfold, so that large rounds are warm-started from the smaller ones before them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    Batches,
    sum_partition_vectors,
    select_texts,
    working_steps,
)
from martwright.llm.gru import Network, NetworkShape, initial_weights
from martwright.llm.words import LOWER_CASE, Words, run_offsets, mix64, rebatch_by_bytes
from martwright.sources.scratch import checkpoint, materialize
from martwright.sources.sizes import repartition_small_input

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_SMOOTHING = 0.1
_ROUND_GROWTH = 8
# Weights are averaged as fixed-point integers so that their sum does not depend on task order.
_FIXED_POINT_SCALE = float(1 << 44)

_BLOCKS_SCHEMA = """
    block long, train_tokens long, doc_ids array<long>, trains array<boolean>, lengths array<long>,
    slots binary, words string, counts array<int>"""
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"""


def _dictionary_encode_tokens(
    texts: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's dictionary index, and each text's token count."""
    strings, counts = [pa.array([_END_TOKEN])], []
    for batch in rebatch_by_bytes([texts]):
        words = Words(batch["text"], LOWER_CASE)
        strings.append(words.strings().cast(pa.string()))
        counts.append(words.counts)
    encoded = pa.chunked_array(strings).dictionary_encode().chunks
    lengths = np.concatenate(counts)
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])[1:]
    return (
        encoded[-1].dictionary,
        np.insert(indices, np.cumsum(lengths), 0),
        lengths + 1,
    )


def _to_token_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Yield one row per block of texts, with its tokens dictionary-encoded."""
    for block_index, batch in enumerate(rebatch_by_bytes(batches, size=block_bytes)):
        words, indices, lengths = _dictionary_encode_tokens(batch)
        train_mask = batch["trains"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            indices[np.repeat(train_mask, lengths)], minlength=len(words)
        )
        word_list = pa.ListArray.from_arrays([0, len(words)], words)
        byte_planes = indices.view(np.uint8).reshape(-1, 4).T.ravel()
        # Later steps on this worker use NumPy, which cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "train_tokens": [counts.sum()],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "trains": [train_mask],
                "lengths": [lengths],
                "slots": [pa.compress(byte_planes, "zstd", asbytes=True)],
                "words": pc.binary_join(word_list, " "),
                "counts": [counts.astype(np.int32)],
            }
        )


class _Block:
    """One row of ``tokenize_documents`` output, decoded into arrays."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, index: int):
        self.doc_ids, self.trains, self.lengths = (
            rows[name][index].values.to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "trains", "lengths")
        )
        buffer = pa.decompress(
            rows["slots"][index].as_buffer(), 4 * self.lengths.sum(), "zstd"
        )
        byte_planes = np.frombuffer(buffer, np.uint8).reshape(4, -1)
        self.slots = np.stack(byte_planes, axis=1).view(np.int32).ravel()
        self.words = pc.split_pattern(rows["words"][index], " ").values


def tokenize_documents(
    docs: DataFrame, trains: Column | None = None, block_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize ``docs`` into blocks for ``LanguageModel`` training and scoring.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
    The model is trained on the rows where ``trains`` is true, or on all rows by default.
    """
    is_train = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    texts = repartition_small_input(
        select_texts(docs, is_train.alias("trains")), "doc_id"
    )
    return checkpoint(
        texts.mapInArrow(
            lambda batches: _to_token_blocks(batches, block_bytes), _BLOCKS_SCHEMA
        )
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Maps ``common`` words to symbol ids by position and hashes the rest into the remaining ids."""

    common: pa.Array
    count: int

    def of(self, words: pa.Array) -> np.ndarray:
        common_ids = pc.index_in(words, self.common).fill_null(-1).to_numpy()
        prefixes = pc.binary_slice(words.cast(pa.binary()), 0, 2).dictionary_encode()
        codes = [
            int.from_bytes(prefix, "little")
            for prefix in prefixes.dictionary.to_pylist()
        ]
        hashed_ids = mix64(np.array(codes, np.uint64)) % (self.count - len(self.common))
        hashed_ids = hashed_ids.astype(np.int32)[prefixes.indices.to_numpy()] + len(
            self.common
        )
        return np.where(common_ids < 0, hashed_ids, common_ids)


@dataclass(frozen=True)
class _Scorer:
    """The model state sent to each task; its size depends only on the network's shape."""

    symbols: _Vocabulary
    masses: np.ndarray
    train_tokens: int
    train_words: int
    shape: NetworkShape
    weights: np.ndarray
    window: int

    def trainer(
        self, round_tokens: int, learning_rate: float
    ) -> Callable[[Batches], Iterator[np.ndarray]]:
        """Return a function that trains a copy of the current weights on each block.

        Each block's resulting weights are scaled by its share of the round's tokens.
        """

        def train(batches: Batches) -> Iterator[np.ndarray]:
            for block in (
                _Block(batch, i) for batch in batches for i in range(len(batch))
            ):
                indices = block.slots[np.repeat(block.trains, block.lengths)]
                network = Network(self.shape, self.weights.copy())
                symbols = self.symbols.of(block.words)[indices]
                network.train(
                    symbols, block.lengths[block.trains], self.window, learning_rate
                )
                scale = _FIXED_POINT_SCALE * len(indices) / round_tokens
                yield np.rint(network.flat.astype(np.float64) * scale).astype(np.int64)

        return train

    def score(self, rows: pa.Table, train_counts: pa.Table) -> pa.Table:
        """Score one block's documents, given the training counts of its in-vocabulary words."""
        block = _Block(rows, 0)
        counts = np.zeros(len(block.words))
        counts[train_counts["slot"].to_numpy()] = train_counts["count"].to_numpy()
        symbols = self.symbols.of(block.words)
        log_counts = np.log10(counts + _SMOOTHING)
        total_mass = self.train_tokens + _SMOOTHING * (self.train_words + 1)

        def sum_per_text(
            word_values: np.ndarray, dtype: type = np.float64
        ) -> np.ndarray:
            return np.add.reduceat(
                word_values[block.slots], run_offsets(block.lengths)[:-1], dtype=dtype
            )

        network = Network(self.shape, self.weights)
        symbol_log_probs = network.log_likelihoods(
            symbols[block.slots], block.lengths, self.window
        )
        emission_log_probs = sum_per_text(log_counts - np.log10(self.masses)[symbols])
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.trains,
                "n_tokens": block.lengths,
                "n_known": sum_per_text(counts > 0, np.int64),
                "base_score": sum_per_text(log_counts - math.log10(total_mass)),
                "score": symbol_log_probs / math.log(10) + emission_log_probs,
            }
        )


def _training_rounds(blocks: DataFrame, seed: int) -> Iterator[tuple[Column, int]]:
    """Yield each round's block filter and token count. Rounds grow geometrically from one block."""
    block_hash = F.xxhash64("block", F.lit(seed))
    # Collects only one row per block to the driver.
    block_stats = (
        blocks.filter(F.col("train_tokens") > 0)
        .select(block_hash, "train_tokens")
        .toArrow()
    )
    hashes, token_counts = (
        column.to_numpy()
        for column in block_stats.sort_by(block_stats.column_names[0]).columns
    )
    start = 0
    while start < len(hashes):
        end = min(max(_ROUND_GROWTH * start, 1), len(hashes))
        in_round = block_hash.between(int(hashes[start]), int(hashes[end - 1])) & (
            F.col("train_tokens") > 0
        )
        yield in_round, int(token_counts[start:end].sum())
        start = end


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``(word, count)`` table of its training tokens."""

    vocabulary: DataFrame
    scorer: _Scorer

    @classmethod
    def fit(
        cls,
        blocks: DataFrame,
        shape: NetworkShape = NetworkShape(),
        *,
        window: int = 16,
        epochs: int = 1,
        learning_rate: float = 0.03,
        seed: int = 0,
    ) -> "LanguageModel":
        """Fit on all training rows from ``tokenize_documents``, backpropagating over ``window`` tokens.

        Duplicate rows count once per occurrence. With no training rows, every word is unknown.
        """
        with working_steps(blocks.sparkSession):
            word_counts = F.inline(F.arrays_zip(F.split("words", " "), "counts")).alias(
                "word", "count"
            )
            by_word = (
                blocks.select(word_counts).filter(F.col("count") > 0).groupBy("word")
            )
            vocabulary = materialize(
                by_word.agg(F.sum("count").alias("count")), lasting=True
            )
            top_words = vocabulary.orderBy(F.desc("count"), "word").limit(
                shape.symbols // 2
            )
            common_words = pa.array(
                [row.word for row in top_words.collect()], pa.string()
            )
            symbols = _Vocabulary(common_words, shape.symbols)

            def count_by_symbol(batches: Batches) -> Iterator[np.ndarray]:
                for batch in batches:
                    symbol_ids = symbols.of(batch["word"])
                    sums = np.zeros(symbols.count, np.int64)
                    np.add.at(sums, symbol_ids, batch["count"].to_numpy())
                    yield np.concatenate(
                        [sums, np.bincount(symbol_ids, minlength=symbols.count)]
                    )

            num_tokens, num_words = sum_partition_vectors(
                vocabulary, count_by_symbol, 2 * shape.symbols
            ).reshape(2, -1)
            # Each shared symbol reserves probability mass for out-of-vocabulary words.
            masses = num_tokens + _SMOOTHING * (
                num_words + (np.arange(shape.symbols) >= len(common_words))
            )
            weights = initial_weights(shape, masses, seed)
            totals = int(num_tokens.sum()), int(num_words.sum())
            scorer = _Scorer(symbols, masses, *totals, shape, weights, window)
            for epoch in range(epochs):
                for in_round, round_tokens in _training_rounds(blocks, seed + epoch):
                    train = scorer.trainer(round_tokens, learning_rate)
                    weighted_sum = sum_partition_vectors(
                        blocks.filter(in_round).drop("counts"), train, shape.size
                    )
                    scorer = replace(
                        scorer,
                        weights=(weighted_sum / _FIXED_POINT_SCALE).astype(np.float32),
                    )
        return cls(vocabulary, scorer)

    def score(self, blocks: DataFrame) -> DataFrame:
        """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per text.

        ``blocks`` is any output of ``tokenize_documents``. ``score`` is the log10 probability of
        the whole text, with the hidden state carried from its first token to its last.
        ``base_score`` is the unigram equivalent, with add-0.1 smoothing over the vocabulary and one
        unknown word. A null or empty text has only its end token. An empty corpus returns no rows.
        """
        scorer = self.scorer
        indexed_words = F.posexplode(F.split("words", " ")).alias("slot", "word")
        block_words = blocks.select(F.col("block").alias("asker"), indexed_words)
        train_counts = block_words.join(self.vocabulary, "word").select(
            "asker", "slot", "count"
        )
        cogrouped = (
            blocks.drop("counts")
            .groupBy("block")
            .cogroup(train_counts.groupBy("asker"))
        )
        scores = cogrouped.applyInArrow(
            lambda rows, counts: scorer.score(rows, counts), _SCORES_SCHEMA
        )
        train_tokens = F.lit(scorer.train_tokens).cast("long").alias("train_tokens")
        return scores.select(*scores.columns[:4], train_tokens, "base_score", "score")
