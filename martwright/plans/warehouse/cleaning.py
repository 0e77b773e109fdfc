"""Profile, clean and validate the raw point-of-sale exports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_form, parse_date
from martwright.functions.planning import evaluate_once
from martwright.functions.text import normalize_spelling, is_blank
from martwright.operators import screening
from martwright.operators.dependencies import fill_blanks, build_unambiguous_lookup
from martwright.operators.joins import skew_join
from martwright.operators.ranking import first_per_key
from martwright.operators.sieve import Sieve, deduplicate
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.stored import StoredTable, store

# Maps category variants to canonical names. The most frequent spelling is not always correct.
CATEGORY_SYNONYMS = {"Grocery": "Groceries"}

# Among a transaction's valid rows, the one that sorts last by these columns is the current version.
VERSION_COLUMNS = ("export_date", "line_no")

AMOUNT_TYPE = "decimal(14,2)"
_AMOUNT_LIMIT = 10**12

_REQUIRED_TEXT_COLUMNS = (
    "transaction_id",
    "store_name",
    "product_name",
    "category",
    "customer_id",
)
_REQUIRED_NUMERIC_COLUMNS = ("units_sold", "unit_price")


def clean_category(category: Column) -> Column:
    """Convert the category to title case and resolve synonyms."""
    return normalize_spelling(category, CATEGORY_SYNONYMS)


def _amount() -> Column:
    return F.col("units_sold") * F.col("unit_price")


def _with_sale_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("sale_date", evaluate_once(parse_date(F.col("date_text"))))


def _rejection_rules() -> dict[str, Column]:
    missing_checks = [is_blank(F.col(name)) for name in _REQUIRED_TEXT_COLUMNS]
    missing_checks += [F.col(name).isNull() for name in _REQUIRED_NUMERIC_COLUMNS]
    return {
        "bad_date": F.col("sale_date").isNull(),
        "missing_value": reduce(or_, missing_checks),
        "not_positive": (F.col("units_sold") <= 0) | (F.col("unit_price") <= 0),
        "overflow": _amount() >= _AMOUNT_LIMIT,
    }


def validate_rows(raw: DataFrame) -> DataFrame:
    """Add ``sale_date`` and a row-level rejection ``reason``, which is null for valid rows."""
    return screening.with_rejection_reason(_with_sale_date(raw), _rejection_rules())


def validate_and_flag_duplicates(raw: DataFrame) -> DataFrame:
    """Validate as in ``validate_rows`` and flag a transaction's later valid rows as duplicates."""
    return screening.screen(
        _with_sale_date(raw), _rejection_rules(), "transaction_id", "line_no"
    )


def with_sale_amount(valid: DataFrame) -> DataFrame:
    """Add ``total_sale_amount`` to rows that passed validation."""
    return valid.withColumn("total_sale_amount", _amount().try_cast(AMOUNT_TYPE))


def extract_sales(raw: DataFrame) -> DataFrame:
    """Return each transaction's first valid row, with ``sale_date`` and ``total_sale_amount``."""
    valid = screening.filter_valid(_with_sale_date(raw), _rejection_rules())
    return with_sale_amount(first_per_key(valid, ["transaction_id"], ["line_no"]))


def extract_corrected_sales(raw: DataFrame) -> DataFrame:
    """Like ``extract_sales``, but apply corrections by keeping the latest valid version."""
    valid = screening.filter_valid(_with_sale_date(raw), _rejection_rules())
    keys = ["transaction_id"]
    latest_first = [F.desc(name) for name in VERSION_COLUMNS]
    return with_sale_amount(
        deduplicate(valid, keys, latest_first, Sieve.of_repeats(raw, keys))
    )


def store_cities(raw: DataFrame) -> DataFrame:
    """Return each store's ``store_city``, if unambiguous, and its number of candidate cities."""
    return build_unambiguous_lookup(raw, "store_name", "store_city")


def profile(raw: DataFrame) -> DataFrame:
    """Compute counts and shares of date formats, category spellings and blank cities per store."""
    profile_columns = {
        "date_format": "date_text",
        "category": "category",
        "blank_city": "store_name",
    }
    profile_name = F.coalesce(
        *(
            F.when(F.grouping(column) == 0, name)
            for name, column in profile_columns.items()
        )
    )
    counts = raw.groupingSets(
        [[column] for column in profile_columns.values()], *profile_columns.values()
    ).agg(
        profile_name.alias("profile"),
        F.count("*").alias("rows"),
        F.count_if(is_blank(F.col("store_city"))).alias("blanks"),
    )
    # Detect date formats after aggregating, so each distinct string is classified only once.
    date_format = F.coalesce(date_form(F.col("date_text")), F.lit("unparsed"))
    date_item = F.when(F.col("profile") == "date_format", date_format)
    is_store_profile = F.col("profile") == "blank_city"
    total_rows = raw.agg(F.count("*")).scalar()
    return (
        counts.groupBy(
            "profile", F.coalesce(date_item, "category", "store_name").alias("item")
        )
        .agg(F.sum("rows").alias("rows"), F.sum("blanks").alias("blanks"))
        .select(
            "profile",
            "item",
            F.when(is_store_profile, F.col("blanks"))
            .otherwise(F.col("rows"))
            .alias("row_count"),
            F.when(is_store_profile, F.col("rows"))
            .otherwise(total_rows)
            .alias("total_rows"),
        )
        .withColumn("share", F.col("row_count") / F.col("total_rows"))
    )


def clean(raw: DataFrame, folder: str) -> DataFrame:
    """Standardise dates and categories, and impute missing store cities where unambiguous.

    Only rows with an unparseable date are dropped. They are written to ``unparsed_dates`` in
    ``folder``. Stores with no city or multiple cities are written to ``stores_without_one_city``.
    """
    with_dates = _with_sale_date(raw)
    unparsed = with_dates.filter(F.col("sale_date").isNull()).drop("sale_date")
    raw_categories = raw.select("category").distinct()
    city_lookup, category_lookup, _ = run_concurrently(
        raw.sparkSession,
        lambda: materialize(store_cities(raw)),
        lambda: materialize(
            raw_categories.withColumn("canonical", clean_category(F.col("category")))
        ),
        lambda: store(unparsed, f"{folder}/unparsed_dates"),
    )
    store(
        city_lookup.filter(F.col("candidates") != 1),
        f"{folder}/stores_without_one_city",
    )
    parsed = with_dates.filter(F.col("sale_date").isNotNull())
    imputed = fill_blanks(
        parsed, city_lookup, "store_name", "store_city", "city_imputed"
    )
    return skew_join(
        imputed, category_lookup, ["category"], "left", counted_on=raw
    ).select(
        "line_no",
        "transaction_id",
        "sale_date",
        "store_name",
        "store_city",
        "city_imputed",
        "product_name",
        F.col("canonical").alias("category"),
        "units_sold",
        "unit_price",
        "customer_id",
    )


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write every raw row under ``outcome=accepted`` or ``outcome=rejected``; return the rejects.

    Both partitions come from a single write, so together they always match the input.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    table = StoredTable(raw.sparkSession, path, "outcome")
    return table.write(
        validate_and_flag_duplicates(raw).withColumn("outcome", outcome)
    ).read(["rejected"])
