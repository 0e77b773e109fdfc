"""All texts and conversations in these tests are synthetic."""

import os

import pytest

from martwright.llm.cli import main
from martwright.llm.token_files import TokenFiles
from tests.llm.corpora import corpus, apply_random_edits, generate_text
from tests.support import bag, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.fixture
def saved(spark, tmp_path):
    def write_table(name, rows, schema=DOCUMENTS_SCHEMA):
        corpus(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *args):
        main([command, *args, "--output", f"{tmp_path}/{command}"])
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


def collect_doc_ids(df):
    return sorted(doc_id for (doc_id,) in collect_tuples(df, "doc_id"))


def test_filter_commands_remove_expected_content_and_preserve_columns(
    saved, run, tmp_path
):
    text = generate_text(0, 200)
    texts = [text, text.upper(), apply_random_edits(text, 0, 1), generate_text(1, 200)]
    docs_path = saved(
        "docs", [(doc_id, doc_text, "web") for doc_id, doc_text in enumerate(texts)]
    )
    items_path = saved(
        "items", [(1, generate_text(1, 20))], "item_id long, text string"
    )
    assert collect_doc_ids(run("drop-copies", docs_path)) == [1, 2, 3]
    assert collect_doc_ids(
        run("drop-near-copies", docs_path, "--threshold", "0.9")
    ) == [0, 3]
    assert collect_doc_ids(run("drop-leaks", docs_path, items_path)) == [0, 1, 2]
    assert collect_doc_ids(run("cut-repeats", docs_path).filter("n_removed > 0")) == [2]

    run("index-texts", docs_path, f"{tmp_path}/index")
    incoming_path = saved("delivery", [(8, text, "web"), (9, "never seen", "news")])
    new_docs = run("drop-indexed", incoming_path, f"{tmp_path}/index")
    assert collect_tuples(new_docs, "doc_id", "source") == [(9, "news")]


def test_data_mixture_is_written_as_token_files(spark, saved, run, tmp_path):
    docs_path = saved("docs", [(1, "a b", "web"), (2, "c d", "code")])
    assert collect_doc_ids(run("mix", docs_path, '{"code": 1}')) == [2, 2]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    run("write-tokens", f"{tmp_path}/mix", f"{tmp_path}/tokens", tokenizer_path, "1")
    tokens_df = TokenFiles(spark, f"{tmp_path}/tokens").read()
    assert sorted(collect_tuples(tokens_df, "doc_id", "start")) == [(2, 0), (2, 3)]


def test_every_document_is_scored(saved, run):
    docs_path = saved(
        "docs", [(doc_id, generate_text(doc_id, 30), "web") for doc_id in range(6)]
    )
    labels_path = saved(
        "labels", [(0, 0, 1), (1, 1, 0)], "doc_id long, toxic int, quality int"
    )
    for command in ("score-toxicity", "score-quality"):
        assert collect_doc_ids(
            run(command, docs_path, labels_path).filter("score BETWEEN 0 AND 1")
        ) == list(range(6))
    scores = run(
        "score-language",
        docs_path,
        "--train-on",
        saved("model", [(0, generate_text(0, 50), "book")]),
    )
    assert bag(scores, "held_out", "train_tokens") == {(True, 51): 6}


def test_chats_are_formatted(saved, run):
    turns_path = saved("turns", [(1, 0, "user", "hi")], TURNS_SCHEMA)
    assert collect_tuples(run("format-chats", turns_path), "text") == [
        ("<|turn|>user<|says|>hi<|end|>\n",)
    ]
