"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martwright.llm.words import Words, run_offsets, mix64, concat_ranges

# The tokenizer's Encoding objects are about 100 times the size of the text, so keep batches small.
_WORDS_AT_ONCE = 2048
_TEXTS_AT_ONCE = 16
_WORDS_IN_A_LINE = 128

_SLOT_BITS = 21
_POOL_IDS = 1 << 23
_KEY_BYTES = 23

_PROBE_TEXT = " It's  two\twords,\n\nnot 12 -- é 日本\r\nend. "
_MARKS = ".,;:!?"
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])


class _WordCache:
    """A direct-mapped cache of token ids for recently seen words, with a fixed number of slots.

    Each slot stores a word's bytes and length, so hash collisions cannot cause false hits, and the
    location of its token ids in ``pool``. Words longer than ``_KEY_BYTES`` are not cached.
    """

    def __init__(self):
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self.pool = np.zeros(_POOL_IDS, np.uint32)
        self._used = 0

    def places(
        self, words: Words, encode: Callable[[pa.Array], pa.LargeListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ``pool`` offset and token count, calling ``encode`` on cache misses."""
        if self._used > _POOL_IDS * 0.9:
            self._slots[:], self._used = 0, 0
        lengths = words.ends - words.starts
        last_byte_offsets = words.ends - 1
        keys = [
            words.load(
                np.minimum(words.starts + offset, last_byte_offsets), lengths - offset
            )
            for offset in (0, 8, 16)
        ]
        keys[2] |= lengths.view(np.uint64) << 56
        slots = (mix64(mix64(keys[0] + keys[2]) + keys[1]) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        *cached_keys, locations = self._slots.take(slots, axis=0).T
        key_mismatch = (
            (cached_keys[0] != keys[0])
            | (cached_keys[1] != keys[1])
            | (cached_keys[2] != keys[2])
        )
        misses = np.flatnonzero(key_mismatch | (lengths > _KEY_BYTES))

        uncached_words = words.strings(misses).dictionary_encode()
        locations[misses] = self._keep(encode(uncached_words.dictionary))[
            uncached_words.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [column[cacheable] for column in (*keys, locations)]
        )
        return (locations >> 32).view(np.int64), (locations & 0xFFFFFFFF).view(np.int64)

    def _keep(self, encoded: pa.LargeListArray) -> np.ndarray:
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy() + self._used
        if bounds[-1] >= len(self.pool):
            self.pool = np.resize(self.pool, bounds[-1] + 1)
        self.pool[self._used : bounds[-1]], self._used = ids, bounds[-1]
        return bounds[:-1] << 32 | np.diff(bounds)


class BatchTokenizer:
    """Encodes whole texts, without adding special tokens.

    Many tokenizers discard whitespace, so a text's token ids are the concatenated ids of its words.
    In that case, only uncached words go through the tokenizer. The constructor probes the tokenizer
    to check whether this holds, and whether punctuation after a letter is a separate token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()

        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.id_count, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

        added_token_chars = set(
            "".join(map(str, self._tokenizer.get_added_tokens_decoder().values()))
        )
        self.by_word = added_token_chars.isdisjoint(string.whitespace) and self._splits(
            *_PROBE_TEXT.split(), _PROBE_TEXT
        )
        self._mark_ids = np.full(256, -1)
        for punct in set(_MARKS) - added_token_chars:
            punct_ids = self._each([punct], 1).values
            probe_words = (f"end{letter}" for letter in string.ascii_letters)
            if len(punct_ids) == 1 and all(
                self._splits(word, punct, word + punct) for word in probe_words
            ):
                self._mark_ids[ord(punct)] = punct_ids[0].as_py()

    def _splits(self, *texts: str) -> bool:
        """Check whether the last text's token ids equal the concatenated ids of the others."""
        return self._each(texts[:-1], 1).values.equals(self._each(texts[-1:], 1).values)

    def _each(self, texts: Sequence[str], batch_size: int) -> pa.LargeListArray:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), batch_size):
            batch = list(texts[start : start + batch_size])
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts.extend(map(len, id_lists))
        return pa.LargeListArray.from_arrays(
            run_offsets(np.array(counts)), np.concatenate(ids)
        )

    def _in_lines(self, words: np.ndarray) -> pa.LargeListArray:
        """Encode words in joined lines for speed, if end-of-word tokens recover their boundaries."""
        starts = range(0, len(words), _WORDS_IN_A_LINE)
        lines = [" ".join(words[start : start + _WORDS_IN_A_LINE]) for start in starts]
        ids = self._each(lines, _TEXTS_AT_ONCE).values
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(words):
            return self._each(words, _WORDS_AT_ONCE)
        return pa.LargeListArray.from_arrays(np.append(0, word_ends), ids)

    def _of_words(self, words: pa.Array) -> pa.LargeListArray:
        texts = words.to_numpy(zero_copy_only=False)
        is_joinable = pc.match_substring_regex(words, r"\A\p{Latin}+\z").to_numpy(
            zero_copy_only=False
        )
        is_joinable = is_joinable & self._ends_word.any()
        encoded_groups = [
            self._each(texts[~is_joinable], _WORDS_AT_ONCE),
            self._in_lines(texts[is_joinable]),
        ]
        return pa.concat_arrays(encoded_groups).take(
            np.argsort(np.argsort(is_joinable, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self.by_word:
            encoded = self._each(texts.to_pylist(), _TEXTS_AT_ONCE)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = Words(texts)
        punct_ids = self._mark_ids.take(words.data.take(words.ends - 1))
        has_trailing_punct = (punct_ids >= 0) & _IS_LETTER.take(
            words.data.take(words.ends - 2)
        )
        words.ends -= has_trailing_punct
        starts, counts = self._memory.places(words, self._of_words)
        counts = counts + has_trailing_punct
        ids = self._memory.pool.take(concat_ranges(starts, counts))
        bounds = run_offsets(counts)
        ids[bounds[1:][has_trailing_punct] - 1] = punct_ids[has_trailing_punct]
        return ids, bounds[words.bounds]
