import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import queries, tokenizing, varint
from martwright.llm.token_files import TokenFiles, read_blocks
from tests.llm.corpora import EDGE_CASE_DOCS, EDGE_CASE_ROWS, corpus, generate_text
from tests.support import collect_tuples


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_tokenize(rows, tokenizer_name, end_id):
    rows = sorted((doc_id, text or "") for doc_id, text in rows)
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    offset = 0
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        yield doc_id, offset, len(encoding) + 1, np.array(
            [*encoding.ids, end_id], "<u4"
        ).tobytes()
        offset += len(encoding) + 1


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varint_round_trip(values):
    control, data = varint.encode(np.array(values, np.uint32))
    assert varint.decode(control, data, len(values)).tolist() == values


def test_varint_matches_documented_format_and_rejects_truncated_data():
    control, data = varint.encode(np.array([255, 256, 1 << 16, 1 << 24]))
    assert (control, data) == (b"\xe4", b"\xff" b"\0\1" b"\0\0\1" b"\0\0\0\1")
    with pytest.raises(ValueError):
        varint.decode(control, data[:-1], 4)


@pytest.fixture(scope="module")
def tokenizers():
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    return reference_tokenizer, tokenizing.BatchTokenizer(reference_tokenizer.to_str())


TEXT_FRAGMENTS = [
    *" \t\n\v\x1c\x85\u00a0aSsİΣ'.,!7é\u0301\u0338<=🙂\x00",
    "'ll",
    "<|endoftext|>",
    "</w>",
]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    reference_tokenizer, batch_tokenizer = tokenizers
    assert batch_tokenizer.by_word
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_overflow_and_collisions_do_not_change_token_ids(
    tokenizers, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 300)
    reference_tokenizer = tokenizers[0]
    batch_tokenizer = tokenizing.BatchTokenizer(tokenizers[0].to_str())
    for length in range(1, 40):
        text = f"{generate_text(length, 5 * length, 30)} {'z' * length}, {'z' * 30}{length} zz\0 zz"
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert batch_tokenizer.encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize(
    "name, end_id", [(queries.TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_through_token_files_in_order(
    spark, tmp_path, name, end_id
):
    extra_rows = [(1000 - n, generate_text(n, n)) for n in range(200)]
    output_dir = str(tmp_path / "tokens")
    docs_df = corpus(spark, EDGE_CASE_ROWS + extra_rows)
    files = TokenFiles.write(docs_df, output_dir, tokenizer_file(name), end_id)
    expected = list(brute_force_tokenize(EDGE_CASE_DOCS + extra_rows, name, end_id))
    assert sorted(collect_tuples(files.read())) == expected

    file_names = sorted(name for (name,) in collect_tuples(files.manifest(), "file"))
    stream = np.concatenate(
        [block.ids for name in file_names for block in read_blocks(output_dir, name)]
    )
    assert len(file_names) > 1 and stream.tobytes() == b"".join(
        row[3] for row in expected
    )
    counts = Counter(stream.tolist())
    counts_by_rank = [
        counts[token]
        for token in np.fromfile(f"{output_dir}/ranks.bin", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    assert sum(size for (size,) in collect_tuples(files.manifest(), "bytes")) < 2 * len(
        stream
    )


def test_corpus_digests_match_reference_tokenizer(spark, tables):
    rows = collect_tuples(queries.read_corpus_table(spark, tables), "doc_id", "text")
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in brute_force_tokenize(rows, queries.TOKENIZER, 1)
    ]
    assert sorted(collect_tuples(queries.token_file_digests(spark, tables))) == expected


def test_empty_corpus(spark, tmp_path):
    files = TokenFiles.write(
        corpus(spark, []), str(tmp_path / "tokens"), tokenizer_file(), 1
    )
    assert collect_tuples(files.manifest()) == collect_tuples(files.read()) == []
