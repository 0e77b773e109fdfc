"""Detect the CSV dialect or JSON format of each file in a directory with a single scan.

Detection is per file because data lake files come from many different producers.
"""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SEPARATORS = ",;\t|"


def _read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    lines_df = spark.read.text(path, lineSep=line_end)
    return lines_df.select("_metadata.file_path", position.alias("place"), "value")


def _first_line() -> Column:
    return F.min_by("value", F.when(F.col("value").rlike(r"\S"), F.col("place"))).alias(
        "first"
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _grouped(files: DataFrame, *dialect: Column) -> dict[tuple, list[str]]:
    paths_by_dialect = defaultdict(list)
    for uri, *options in sorted(files.select("file_path", *dialect).collect()):
        paths_by_dialect[tuple(options)].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        )
    return paths_by_dialect


def detect_csv_dialects(
    spark: SparkSession, path: str
) -> dict[tuple[str, str | None], list[str]]:
    """Return glob-escaped file paths grouped by separator and line ending.

    The line ending is None for files without multiline fields. Those files are splittable and can
    be read line by line regardless of their line endings.
    """
    value, first_line = F.col("value"), F.col("first")
    has_unbalanced_quotes = _count_occurrences(value, '"') % 2 == 1
    in_first_split = F.col("place.file_block_start") == 0
    ending = F.struct("place", value.endswith("\r").alias("crlf"))
    files_df = (
        _read_lines(spark, path, "\n")
        .groupBy("file_path")
        .agg(
            _first_line(),
            F.sort_array(
                F.collect_list(F.when(has_unbalanced_quotes & in_first_split, ending))
            ).alias("uneven"),
            # Whitespace-only rows also need multiline mode, since a line-by-line read skips them.
            F.bool_or(
                has_unbalanced_quotes | value.rlike(r"(?s)\r.|\A[ \t]+\r?\z")
            ).alias("multi_line"),
        )
    )
    unquoted = F.regexp_replace(first_line, r'"[^"]*("|\z)', "")
    separator_scores = (
        F.struct(
            _count_occurrences(unquoted, sep),
            F.lit(-rank),
            F.lit(sep).alias("separator"),
        )
        for rank, sep in enumerate(_SEPARATORS)
    )
    # If the first line has unbalanced quotes, its record ends on the next unbalanced line.
    is_crlf = F.when(
        _count_occurrences(first_line, '"') % 2 == 1, F.get("uneven", 1)["crlf"]
    )
    line_end = (
        F.when(~F.col("multi_line"), None)
        .when(unquoted.rlike(r"(?s)\r."), "\r")
        .when(is_crlf.otherwise(first_line.endswith("\r")), "\r\n")
        .otherwise("\n")
    )
    return _grouped(
        files_df.filter(first_line.isNotNull()),
        F.greatest(*separator_scores)["separator"],
        line_end,
    )


def detect_json_formats(spark: SparkSession, path: str) -> dict[tuple[bool], list[str]]:
    """Group file paths by whether the file contains a single multiline JSON array."""
    value = F.col("value")
    split_start = F.col("place.file_block_start").alias("start")
    opens_array = value.rlike(r"\A\s*\[") & F.json_array_length(value).isNull()
    # A boolean and a number allow hash aggregation; a string buffer would sort all lines.
    splits_df = (
        _read_lines(spark, path)
        .filter(value.rlike(r"\S"))
        .groupBy("file_path", split_start)
        .agg(F.min_by(opens_array, "place.line").alias("opens"))
    )
    files_df = splits_df.groupBy("file_path").agg(
        F.min_by("opens", "start").alias("opens")
    )
    return _grouped(files_df, F.col("opens"))
