"""Blank checks, spelling normalization and tokenization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.planning import let

_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_WORD_PATTERN = r"[^ \t\r\n]+"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces. Never returns null."""
    return text.isNull() | (F.trim(text) == "")


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters: ``home-care`` becomes ``Home-Care``.

    ``initcap`` is unsuitable because it only treats spaces as word boundaries.
    """
    parts = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)

    def capitalise(part: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(part, F.lit(1))), F.lower(F.substr(part, F.lit(2)))
        )
        return F.when(part.rlike(r"\A\p{L}"), capitalised).otherwise(part)

    return F.array_join(F.transform(parts, capitalise), "")


def normalize_spelling(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Title-case ``text``, then replace it if the result is a key of ``synonyms``."""
    synonym_map = F.create_map(
        *(F.lit(word) for pair in synonyms.items() for word in pair)
    )
    synonym_map = synonym_map.cast("map<string,string>")
    return let(
        title_case(text),
        lambda name: F.coalesce(F.try_element_at(synonym_map, name), name),
    )


def words(text: Column) -> Column:
    """Split ``text`` into words on spaces, tabs and line breaks, but not non-breaking spaces."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def split_sentences(text: Column) -> Column:
    """Split ``text`` into sentences on whitespace that follows ``.``, ``?`` or ``!``."""
    return F.split(text, r"(?<=[.!?])\s")


def tokens(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, preserving accents and duplicates."""
    raw_tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    # Lowercase after tokenizing, since it can expand a letter into a letter plus a combining mark.
    return F.array_remove(F.split(F.lower(F.array_join(raw_tokens, " ")), " "), "")


def has_token(text: Column) -> Column:
    """Check whether ``text`` contains a letter or a digit."""
    return text.rlike(_TOKEN_PATTERN)
