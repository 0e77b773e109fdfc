"""Compute text embeddings with a pluggable model."""

from collections.abc import Callable, Iterator, Sequence
from hashlib import shake_128
from itertools import groupby
from pathlib import PurePath
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.vectors import DIMENSIONS
from martwright.operators.matrices import (
    EMBEDDING,
    as_column,
    split_batches,
    sparse_product,
    normalize_rows,
)

Model = Callable[[Sequence[str]], np.ndarray]

_FUNCTION_WORDS = """
    a about after an and are as at be before by for from had has have in is it of on or our so
    that the this to was we were what when which who with""".split()

_TEXT_BATCH_SIZE = 512
_WINDOW_BATCH_SIZE = 64

# Maps each supported ONNX input name to the corresponding tokenizer Encoding attribute.
_ONNX_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


class TextEncoder(Protocol):
    """Encoder interface for search jobs. Vectors are only compared if their encoder names match."""

    name: str

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Set ``embedding`` to the L2-normalised embedding of ``text_col``."""


class Encoder(NamedTuple):
    """A named model. ``load`` runs once per task and returns a function that embeds texts."""

    name: str
    load: Callable[[], Model]
    dimensions: int = DIMENSIONS

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Set ``embedding`` to the L2-normalised embedding of ``text_col``."""
        name, load, dimensions = self

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for batch in split_batches(batches, _TEXT_BATCH_SIZE):
                texts = batch.fill_null("").dictionary_encode()
                vectors = np.asarray(
                    model(texts.dictionary.to_pylist()), dtype=np.float64
                )
                expected_shape = (len(texts.dictionary), dimensions)
                if vectors.shape != expected_shape or not np.isfinite(vectors).all():
                    raise ValueError(
                        f"{name} must give finite values of shape {expected_shape}"
                    )
                yield as_column(
                    normalize_rows(vectors).astype(np.float32)[texts.indices.to_numpy()]
                )

        return df.withColumn(EMBEDDING, encode(text_col))


def _encode_hashed_words(texts: Sequence[str]) -> np.ndarray:
    tokenized = pc.split_pattern_regex(
        pc.utf8_lower(pa.array(texts, pa.string())), r"[^\pL\pN]+"
    )
    words = tokenized.flatten().dictionary_encode()
    vocab = words.dictionary
    vocab_size = len(words.dictionary)
    flat_indices = (
        pc.list_parent_indices(tokenized).to_numpy() * vocab_size
        + words.indices.to_numpy()
    )
    flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
    doc_indices, term_indices = np.divmod(flat_indices, vocab_size)

    digests = b"".join(
        shake_128(w.encode()).digest(DIMENSIONS // 8) for w in vocab.to_pylist()
    )
    signs = (
        np.unpackbits(np.frombuffer(digests, np.uint8))
        .view(np.int8)
        .reshape(vocab_size, -1)
        * 2
        - 1
    )
    signs[np.asarray(pc.equal(vocab, ""))] = 0
    is_function_word = np.asarray(pc.is_in(vocab, pa.array(_FUNCTION_WORDS)))
    # Integer weights keep the sum exact, so embeddings do not depend on batching.
    weights = np.where(
        is_function_word[term_indices], 1, 4 + 4 * np.frexp(term_counts)[1]
    )
    return sparse_product(doc_indices, term_indices, weights, signs, len(texts))


# Default encoder; requires no model download. A text is embedded as the weighted sum of fixed
# pseudo-random word vectors, which captures lexical overlap but not synonyms.
HASHING_ENCODER = Encoder("hashed-words-1", lambda: _encode_hashed_words)


def onnx_encoder(
    model_dir: str, dimensions: int = DIMENSIONS, window: int = 256
) -> Encoder:
    """A neural sentence model: ``model.onnx`` and ``tokenizer.json`` in a folder on every executor.

    A text's direction is the mean of its token vectors. One with more than ``window`` tokens is
    read in several windows, not cut off. It needs the ``onnxruntime`` and ``tokenizers`` packages.
    """

    def load() -> Model:
        from onnxruntime import InferenceSession, SessionOptions
        from tokenizers import Encoding, Tokenizer

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = InferenceSession(f"{model_dir}/model.onnx", options)
        input_fields = {
            model_input.name: _ONNX_INPUTS[model_input.name]
            for model_input in session.get_inputs()
        }

        def sum_token_embeddings(encodings: Sequence[Encoding]) -> np.ndarray:
            for encoding in encodings:
                encoding.pad(max(len(encodings[-1]), 1))
            inputs = {
                name: np.int64([getattr(encoding, field) for encoding in encodings])
                for name, field in input_fields.items()
            }
            mask = np.float32([encoding.attention_mask for encoding in encodings])
            return np.einsum("pt,ptd->pd", mask, session.run(None, inputs)[0])

        def iter_windows(texts: Sequence[str]) -> Iterator[tuple[int, Encoding]]:
            for row_index, tokens in enumerate(
                tokenizer.encode_batch(texts, add_special_tokens=False)
            ):
                tokens.truncate(window - tokenizer.num_special_tokens_to_add(False))
                first_window = tokenizer.post_process(tokens)
                yield from (
                    (row_index, encoding)
                    for encoding in (first_window, *first_window.overflowing)
                )

        def encode(texts: Sequence[str]) -> np.ndarray:
            sums = np.zeros((len(texts), dimensions))
            sorted_windows = sorted(iter_windows(texts), key=lambda pair: len(pair[1]))
            # Without an attention mask, padding affects the output, so batch by equal length.
            has_mask = "attention_mask" in input_fields
            for _, group in groupby(
                sorted_windows, lambda pair: has_mask or len(pair[1])
            ):
                row_indices, encodings = zip(*group)
                for start in range(0, len(row_indices), _WINDOW_BATCH_SIZE):
                    batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
                    np.add.at(
                        sums,
                        list(row_indices[batch_slice]),
                        sum_token_embeddings(encodings[batch_slice]),
                    )
            return sums

        return encode

    return Encoder(PurePath(model_dir).name, load, dimensions)
