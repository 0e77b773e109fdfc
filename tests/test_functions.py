import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from martwright.functions import dates, documents, numbers, text, vectors
from martwright.sources.literals import as_struct, create_df
from tests.support import collect_tuples


def evaluate(spark, column_fn, cases, schema="x string") -> list:
    """Evaluate ``column_fn`` for each case, given as a value of ``x`` or a tuple of all column values."""
    df = create_df(
        spark, [case if isinstance(case, tuple) else (case,) for case in cases], schema
    )
    return [
        value
        for (value,) in collect_tuples(df.select(column_fn(*map(F.col, df.columns))))
    ]


def assert_maps(spark, column_fn, expected: dict, schema="x string"):
    assert dict(zip(expected, evaluate(spark, column_fn, expected, schema))) == expected


def test_date_parsing_is_day_first_and_strict(spark):
    valid_dates = {
        "2023-05-12": date(2023, 5, 12),
        "12/05/2023": date(2023, 5, 12),
        "3-4-2023": date(2023, 4, 3),
        "2024-2-29": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_dates = [
        None,
        "",
        "31/02/2023",
        "2023-02-29",
        "5/13/2023",
        " 2023-05-17",
        "2023-05-17\n",
    ]
    invalid_dates += [
        "11-06-23",
        "2023/06/11",
        "1-2/2023",
        "0000-01-01",
        "12023-01-01",
        "٢٠٢٣-1-1",
    ]
    assert_maps(spark, dates.parse_date, valid_dates | dict.fromkeys(invalid_dates))
    assert_maps(spark, dates.date_form, {"1-2-2023": "DD-MM-YYYY", "30-2-2023": None})


def test_date_arithmetic_uses_utc(spark):
    monday = datetime(2024, 3, 11, tzinfo=UTC)
    sunday = monday - timedelta.resolution
    pre_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    days = {
        monday: date(2024, 3, 11),
        sunday: date(2024, 3, 10),
        pre_epoch: date(1969, 12, 31),
    }
    assert_maps(spark, dates.utc_date, days, "x timestamp")
    weeks = {monday: date(2024, 3, 11), sunday: date(2024, 3, 4)}
    assert_maps(spark, dates.utc_week_start, weeks, "x timestamp")
    hours = {
        sunday: monday - timedelta(hours=1),
        pre_epoch: pre_epoch.replace(minute=0),
    }
    assert_maps(
        spark, lambda x: dates.bucket_start(x, timedelta(hours=1)), hours, "x timestamp"
    )


def test_title_case_matches_python_str_title(spark):
    cases = ["home-care", "T-SHIRT", "5kg bag", " éCLAIR's ", "a_b", "", "12"]
    assert_maps(
        spark, text.title_case, {None: None, **{case: case.title() for case in cases}}
    )


def test_synonyms_apply_after_title_case(spark):
    spellings = {
        "GROCERY": "Groceries",
        "grocery ": "Grocery ",
        "toys": "Toys",
        None: None,
    }
    assert_maps(
        spark, lambda x: text.normalize_spelling(x, {"Grocery": "Groceries"}), spellings
    )
    assert_maps(spark, lambda x: text.normalize_spelling(x, {}), {"toys": "Toys"})


def test_tokenization_and_blank_detection(spark):
    assert_maps(
        spark, text.words, {" a\u00a0b\r\nc,\td ": ["a\u00a0b", "c,", "d"], " ": []}
    )
    assert_maps(
        spark, text.tokens, {"Café, CAFÉ-2x_y": ["café", "café", "2x", "y"], "?!": []}
    )
    assert_maps(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, " a": False},
    )


def test_money_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    def compute_expected_ratio(numerator, denominator):
        cents = Fraction(numerator) / Fraction(denominator) * 100
        return (
            Decimal(math.floor(abs(cents) + Fraction(1, 2)) * (-1 if cents < 0 else 1))
            / 100
        )

    rng = random.Random(1)
    cases = [
        (Decimal("324341.37"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("49999.99"), 10**7),
    ]
    cases += [
        (Decimal(rng.randint(-(10**20), 10**20)) / 100, n) for n in range(-99, 99, 2)
    ]
    expected = {case: compute_expected_ratio(*case) for case in cases} | {
        (Decimal(1), 0): None,
        (None, 3): None,
    }
    assert expected[cases[0]] == Decimal("162170.69") and expected[cases[2]] == 0
    assert_maps(
        spark, numbers.money_ratio, expected, "top decimal(38,2), bottom bigint"
    )


def test_effective_price_rounds_half_up_without_overflow(spark):
    prices = {(2999, 40): 1799, (5, 50): 3, (7, 100): 0, (2**63 - 1, 0): 2**63 - 1}
    assert_maps(spark, numbers.effective_price, prices, "amount bigint, percent bigint")


def test_is_vector_requires_expected_dimension_and_finite_values(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    cases = [[1.0, -2.0], [0.0, 0.0], *invalid_vectors]
    actual = evaluate(spark, lambda x: vectors.is_vector(x, 2), cases, "x array<float>")
    assert [bool(is_valid) for is_valid in actual] == [True, True] + [False] * len(
        invalid_vectors
    )


def test_parse_document_requires_single_well_formed_json_value(spark):
    # Synthetic JSON, deliberately malformed for this test.
    malformed = [
        None,
        "",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed.append('{"a":1},"checksum":1}')
    expected = {' {"a": [1, null]}\n': '{"a":[1,null]}', **dict.fromkeys(malformed)}
    assert_maps(spark, lambda x: F.to_json(documents.parse_document(x)), expected)


def test_extract_strict_returns_null_on_type_mismatch(spark):
    schema = as_struct(
        "s string, n bigint, d double, b boolean, t timestamp, l array<bigint>"
    )
    matching_types = {
        "s": "7",
        "n": 7,
        "d": 7,
        "b": True,
        "t": "2025-03-01T00:00:00Z",
        "l": [1, "2"],
    }
    wrong_types = {
        "s": 7,
        "n": "7",
        "d": "7",
        "b": 1,
        "t": "2025-03-01 00:00:00",
        "l": "[1]",
    }
    edge_cases = {
        "s": {},
        "n": 7.5,
        "d": True,
        "b": "true",
        "t": "2025-02-30T00:00:00Z",
        "l": {},
    }
    cases = [
        json.dumps({"x": value})
        for value in (matching_types, wrong_types, edge_cases, {"n": 2**70}, 5, None)
    ]
    df = create_df(spark, zip(cases), "doc string").select(
        F.parse_json("doc").alias("v")
    )
    actual = [
        value
        for (value,) in collect_tuples(
            df.select(documents.extract_strict("v", "x", schema))
        )
    ]
    all_null = dict.fromkeys(matching_types)
    expected_struct = matching_types | {
        "t": datetime(2025, 3, 1, tzinfo=UTC),
        "l": [1, None],
    }
    assert actual == [expected_struct, all_null, all_null, all_null, None, None]


def test_with_value_creates_parents_and_preserves_existing_data(spark):
    def set_nested_field(x):
        return F.to_json(
            documents.with_value(F.parse_json(x), "a.b", F.parse_json(F.lit("1")))
        )

    expected = {
        "{}": '{"a":{"b":1}}',
        '{"a":null}': '{"a":{"b":1}}',
        '{"a":{"b":0,"c":null},"d":[2]}': '{"a":{"b":1,"c":null},"d":[2]}',
        '{"a":9}': '{"a":{"b":1,"former_value":9}}',
    }
    assert_maps(spark, set_nested_field, expected)
