import pytest

from martwright.operators import sieve
from martwright.operators.ranking import first_per_key
from martwright.operators.sieve import Sieve, deduplicate
from tests.support import bag


@pytest.mark.parametrize("word_bits", [1, 20], ids=["overfull", "roomy"])
def test_duplicate_filter_preserves_rows_even_when_saturated(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = spark.range(1000).selectExpr("id", "nullif(id % 900, 7) AS key")
    duplicate_filter = Sieve.of_repeats(df, ["key"])
    candidates = bag(duplicate_filter.possible(df))
    assert candidates + bag(duplicate_filter.ruled_out(df)) == bag(df)
    assert candidates >= bag(df.filter("id % 900 < 100"))
    assert (candidates.total() == 200) == (word_bits == 20)
    deduplicated_df = deduplicate(df, ["key"], ["id"], duplicate_filter)
    assert bag(deduplicated_df) == bag(first_per_key(df, ["key"], ["id"]))
