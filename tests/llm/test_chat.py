"""All conversations and attachment references in these tests are synthetic."""

import hashlib
import random
from dataclasses import dataclass

from pyspark.sql import functions as F

from martwright.llm import chat
from martwright.llm.chat import (
    PartVisitor,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from tests.llm.corpora import LONG_TEXT, corpus
from tests.support import get_physical_plan, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, content array<{chat.PART_TYPE}>"
)


def compute_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "🙂 Is <|image|> in "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "vet.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"text": "Yes: "},
        {"type": "image"},
        {"type": "hologram", "text": "!"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = format_conversations(
        corpus(spark, rows, MULTIPART_TURNS_SCHEMA), "content"
    ).collect()
    assert row.text == (
        "<|turn|>user<|says|>🙂 Is <\\|image|> in <|image|><|audio|><|document|><|end|>\n"
        "<|turn|>assistant<|says|>Yes: <|image|>!<|end|>\n"
        "<|turn|>user<|says|><|end|>\n"
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "vet.pdf", 768),
        ("image", None, 1),
    ]
    assert all(
        row.text.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes: ", "!"]


def test_supports_custom_visitor_token_counts_and_training_on_end_token(spark):
    @dataclass(frozen=True)
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder(part, F.lit(576))

    rows = [
        (
            1,
            0,
            "assistant",
            [{"type": "image", "uri": "a.png"}, {"type": "text", "text": "x"}],
        )
    ]
    turns = corpus(spark, rows, MULTIPART_TURNS_SCHEMA)
    row = format_conversations(
        turns, "content", visitor=FixedImageTokensVisitor(), train_on_end=True
    ).first()
    assert row.attachments[0].tokens == 576
    assert (
        "".join(row.text[start:end] for start, end in row.loss_spans) == "x" + chat.END
    )


def test_escapes_control_tokens_in_text_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.TURN,
        chat.SAYS,
        chat.END,
        *"\\\\<|>[/s\n\r🙂",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(99)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        corpus(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    for conv_id, text in collect_tuples(formatted, "conv_id", "text"):
        assert parse_turns(text) == conversations[conv_id]
        assert [text.count(control) for control in chat.CONTROL_STRINGS] == [15] + [
            0
        ] * 6
    assert {
        row[0]: row[1:5] for row in collect_tuples(audit_conversations(formatted))
    } == {conv_id: compute_digests(turns) for conv_id, turns in conversations.items()}
    assert get_physical_plan(formatted).count("Exchange") == 1


def test_handles_edge_case_rows_and_long_conversations(spark):
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, -3, "assistant", LONG_TEXT),
    ]
    edge_case_rows += [
        (1, 7, "user", "b"),
        *[(1, 7, "user", "a")] * 2,
        (None, 0, "user", "lost"),
    ]
    long_conversation = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(3000)
    ]
    rows = edge_case_rows + [(2, i, *turn) for i, turn in enumerate(long_conversation)]
    formatted = format_conversations(
        corpus(spark, rows, TURNS_SCHEMA).withColumn("segment", F.lit(1))
    )
    assert max(collect_tuples(formatted, "n_turns")) == (256,)
    expected_turns = [
        ("assistant", LONG_TEXT),
        ("", ""),
        *(("user", t) for t in ("a", "a", "b", "last")),
    ]
    audited = sorted(row[:5] for row in collect_tuples(audit_conversations(formatted)))
    assert audited == [
        (1, *compute_digests(expected_turns)),
        (2, *compute_digests(long_conversation)),
    ]


def test_skewed_null_and_duplicate_turn_numbers_are_split_into_segments(
    spark, at_scale
):
    unnumbered = [("assistant", f"turn {i:03}") for i in range(200)]
    duplicates = [("user", "again")] * 100
    rows = [(1, None, *turn) for turn in reversed(unnumbered)] + [
        (1, 3, *turn) for turn in duplicates
    ]
    rows += [
        (1, 2, "user", "first"),
        (1, 4, "assistant", "a reply"),
        (2, None, "user", "alone"),
    ]
    formatted = format_conversations(
        corpus(spark, rows, TURNS_SCHEMA), segment_turns=16
    )
    assert max(collect_tuples(formatted, "n_turns")) == (16,)
    expected_turns = [
        ("user", "first"),
        *duplicates,
        ("assistant", "a reply"),
        *unnumbered,
    ]
    audited = sorted(row[:5] for row in collect_tuples(audit_conversations(formatted)))
    assert audited == [
        (1, *compute_digests(expected_turns)),
        (2, *compute_digests([("user", "alone")])),
    ]


def test_no_turns(spark):
    assert (
        collect_tuples(
            audit_conversations(format_conversations(corpus(spark, [], TURNS_SCHEMA)))
        )
        == []
    )
