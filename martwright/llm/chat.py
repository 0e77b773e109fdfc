"""Format conversations with a reversible chat template, attachment metadata and a loss mask.

A turn is a list of typed parts, each rendered by a visitor. Text is escaped, while images, audio
and documents become placeholders whose URIs and token counts are stored alongside the text.
A formatted turn looks like this::

    <|turn|>user<|says|>What is this? <|image|><|end|>

Escaping doubles every backslash and inserts one after the first character of each control string,
so content cannot terminate its turn or inject another. ``unescape`` restores the original text.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.corpus import Batches
from martwright.llm.words import rebatch_by_bytes
from martwright.operators.joins import skew_join
from martwright.operators.numbering import running_total
from martwright.sources.literals import as_struct
from martwright.sources.scratch import materialize

PART_TYPE = """struct<
    type: string, text: string, uri: string, width: int, height: int,
    seconds: double, pages: int>"""

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"

# This template's marker prefix, plus the markers of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_SEGMENT_KEYS = ["conv_id", "segment"]
_RUN_KEYS = [*_SEGMENT_KEYS, "run"]
_TURN_ORDER = ["turn", "role", "content"]
_LAST_SEGMENT = (1 << 63) - 1
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, SAYS, END))), re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_AUDIT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_attachments long, attachment_tokens long"""


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in ``text``. Null becomes an empty string."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into ``(role, text)`` pairs. Attachments remain as placeholders."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]


def _piece(text: Column, attachment: Column | None = None) -> Column:
    attachment_col = F.lit(None) if attachment is None else attachment
    attachment_col = attachment_col.cast(
        "struct<type: string, uri: string, tokens: long>"
    )
    return F.struct(text.alias("text"), attachment_col.alias("attachment"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders message parts by type. The fields configure attachment token counts.

    An attachment of unknown size gets the minimum count for its type. Subclass this visitor for
    models that use different placeholders or token counting rules.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as ``(text, attachment)``. Unknown or null types are treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _piece(escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            self._whole(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder(part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            part, self._whole(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(part, self._whole(part["pages"]) * self.tokens_per_page)

    @staticmethod
    def _whole(value: Column) -> Column:
        return F.greatest(F.ceil(value), F.lit(1))

    @staticmethod
    def placeholder(part: Column, token_count: Column) -> Column:
        """Render the placeholder for the part's type, representing ``token_count`` tokens."""
        marker = F.format_string("<|%s|>", part["type"])
        return _piece(marker, F.struct(part["type"], part["uri"], token_count))


def _split_into_runs(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``run`` column that splits each segment into chunks of at most ``max_turns`` turns.

    Only null or duplicate turn numbers can make a segment exceed the limit. To avoid sending it to
    one task, identical turns are grouped and numbered with a range-partitioned running total.
    """
    segment_sizes = turns.groupBy(*_SEGMENT_KEYS).count()
    oversized_keys = materialize(
        segment_sizes.where(F.col("count") > max_turns).select(*_SEGMENT_KEYS)
    )
    unsplit_df = turns.withColumn("run", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return unsplit_df
    turn_counts = (
        skew_join(turns, oversized_keys, _SEGMENT_KEYS, "semi")
        .groupBy(*turns.columns)
        .count()
    )
    cumulative_counts = running_total(
        turn_counts, _SEGMENT_KEYS, _TURN_ORDER, F.col("count"), "end"
    )
    start = F.col("end") - F.col("count")
    end = F.col("end")
    run = F.col("run")
    run_ids = F.sequence(F.floor(start / max_turns), F.floor((end - 1) / max_turns))
    positions = F.sequence(
        F.greatest(start, run * max_turns), F.least(end, (run + 1) * max_turns) - 1
    )
    split_df = cumulative_counts.withColumn("run", F.explode(run_ids)).repartition(
        *_RUN_KEYS
    )
    split_df = split_df.withColumn("place", F.explode(positions)).select(
        unsplit_df.columns
    )
    return skew_join(unsplit_df, oversized_keys, _SEGMENT_KEYS, "anti").unionByName(
        split_df
    )


def format_conversations(
    turns: DataFrame,
    parts_col: str | None = None,
    *,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    train_on_end: bool = False,
    segment_turns: int = 256,
) -> DataFrame:
    """Format turns as ``(conv_id, segment, run, n_turns, text, loss_spans, attachments)`` rows.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and either ``text`` or the ``PART_TYPE`` array
    named by ``parts_col``. Conversations are segmented every ``segment_turns`` turn numbers to
    distribute long ones across the cluster. Segments that still exceed that size are split into
    runs. Concatenating the rows in segment and run order gives the full conversation text.
    ``loss_spans`` holds the half-open code point ranges written by ``trained_role``, including the
    end marker if ``train_on_end`` is set. ``attachments`` lists each placeholder's offset, type,
    URI and token count, in order.

    Null text, roles and parts are treated as empty. Turns with a null number go in a separate final
    segment. Ties on turn number are ordered by role and content, and duplicate rows are preserved.
    Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input produces
    empty output.
    """
    if segment_turns < 1:
        raise ValueError("a segment holds at least one turn")
    if parts_col is None:
        content = F.array(
            visitor.visit_text(F.struct(F.col("text").cast("string").alias("text")))
        )
    else:
        content = F.coalesce(
            F.transform(parts_col, lambda part: visitor.visit(part)), F.array()
        )
    segment = F.coalesce(F.expr(f"turn div {segment_turns}"), F.lit(_LAST_SEGMENT))
    rendered_df = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        "role",
        content.alias("content"),
    )

    is_trained_role = F.col("role").eqNullSafe(trained_role)
    header = _piece(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
    turn_parts = F.concat(
        F.array(header.withField("loss", F.lit(False))),
        F.transform(
            "content",
            lambda p: p.withField("loss", is_trained_role & p["attachment"].isNull()),
        ),
        F.array(
            _piece(F.lit(END)).withField("loss", is_trained_role & F.lit(train_on_end))
        ),
    )
    run_window = Window.partitionBy(*_RUN_KEYS)
    cumulative_window = run_window.orderBy("place", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    parts_with_offsets = (
        _split_into_runs(rendered_df.withColumn("segment", segment), segment_turns)
        .withColumn("place", F.row_number().over(run_window.orderBy(*_TURN_ORDER)))
        .select(*_RUN_KEYS, "place", F.posexplode(turn_parts))
        .select(*_RUN_KEYS, "place", "pos", "col.*")
        .withColumn("end", F.sum(F.length("text")).over(cumulative_window))
        .withColumn("start", F.col("end") - F.length("text"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    has_text = F.col("end") > F.col("start")
    has_attachment = F.col("attachment").isNotNull()
    attachment_fields = "attachment.type", "attachment.uri", "attachment.tokens"
    return parts_with_offsets.groupBy(*_RUN_KEYS).agg(
        F.max("place").cast("long").alias("n_turns"),
        F.array_join(collect_sorted(has_text, "text")["text"], "").alias("text"),
        collect_sorted(has_text & F.col("loss"), "end").alias("loss_spans"),
        collect_sorted(has_attachment, *attachment_fields).alias("attachments"),
    )


def _audit_conversation(conv_id: int, segments: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = attachment_tokens = 0
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["text"])
        n_attachments += len(segment["attachments"])
        attachment_tokens += sum(
            attachment["tokens"] for attachment in segment["attachments"]
        )
    digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, n_turns, *digests, formatted_chars, n_attachments, attachment_tokens


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text in the loss spans. Single-row conversations are processed without
    repartitioning. Digests must be computed sequentially, so the rows of a longer conversation are
    streamed through a single task in order.
    """
    schema = to_arrow_schema(as_struct(_AUDIT_SCHEMA))

    def audit_partition(batches: Batches) -> Batches:
        segments = (
            row for batch in rebatch_by_bytes(batches) for row in batch.to_pylist()
        )
        rows = (
            _audit_conversation(*group)
            for group in groupby(segments, itemgetter("conv_id"))
        )
        while chunk := list(islice(rows, 4096)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    continuation_rows = formatted_df.where(
        (F.col("segment") != 0) | (F.col("run") != 0)
    )
    split_conv_ids = materialize(continuation_rows.select("conv_id").distinct())
    unsplit_df, split_df = (
        formatted_df.join(split_conv_ids, "conv_id", how) for how in ("anti", "semi")
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions(*_RUN_KEYS)
    return unsplit_df.mapInArrow(audit_partition, _AUDIT_SCHEMA).union(
        sorted_df.mapInArrow(audit_partition, _AUDIT_SCHEMA)
    )
