"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from martwright.sources.literals import create_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    band block bytes component copies count digest item_id key label leader mass n_shingles node
    origin page part prefix row score shard size slot statistics target tile trains
    weight""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = generate_text(1, 30_000)

# Nulls, empty and very long texts, unusual whitespace, duplicate rows and boundary IDs.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-(2**63), "The smallest id of all holds a text that a later one holds too"),
    (-5, None),
    (0, ""),
    (1, " \t\r\n\v\f "),
    (2, "one"),
    (3, "ONE"),
    (4, "one\x00"),
    (5, "École de\u00a0nuit 日本語 🙂 \x1c\x85 <|endoftext|>"),
    (6, "école de\u00a0nuit 日本語 🙂 \x1c\x85 <|endoftext|>"),
    (7, "a row that comes twice and has enough words for a window"),
    (7, "a row that comes twice and has enough words for a window"),
    (8, "x" * 70_000),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "\nwith one more line"),
    (11, "again " * 300),
    (2**63 - 1, "The smallest\tid of all holds a text\nthat a later one holds too"),
]
EDGE_CASE_DOCS = [row for row in EDGE_CASE_ROWS if row[0] is not None]


def corpus(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame from the rows, with extra columns to expose column name collisions."""
    df = create_df(spark, rows, schema)
    return df.withColumns(
        {name: F.lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
