import json
import random
from datetime import UTC, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martwright.plans.catalog import (
    evolve,
    finds,
    insert,
    layout,
    load,
    model,
    profile,
    queries,
)
from martwright.plans.catalog.queries import END_OF_SEASON
from martwright.sources.stored import StoredTable
from tests.samples import add_row_numbers, submission
from tests.support import (
    bag,
    get_physical_plan,
    make_raw_table,
    collect_tuples,
    write_tables,
)

NOW = datetime(2025, 2, 1, 8, 30, tzinfo=UTC)


def make_feed_df(spark, *submissions):
    return make_raw_table(spark, "catalog_feed", add_row_numbers(submissions, "seq"))


def make_documents_df(spark, *submissions):
    return model.extract_documents(make_feed_df(spark, *submissions))


def simulate_sequential_inserts(rows) -> dict:
    inserted_ids = set()
    aborted_batches = set()
    reasons = {}
    for batch, seq, doc_id in sorted(rows):
        if doc_id is None:
            reasons[seq] = "not_a_document"
        elif batch in aborted_batches:
            reasons[seq] = "after_duplicate"
        elif doc_id in inserted_ids:
            reasons[seq] = "duplicate_id"
            aborted_batches.add(batch)
        else:
            reasons[seq] = None
            inserted_ids.add(doc_id)
    return reasons


def random_batches(chance):
    ids = [None, *["hot"] * 10, *(f"id{n}" for n in range(150))]
    return [(chance.randrange(40), chance.choice(ids)) for _ in range(300)]


def chained_batches(chance):
    """Generate batches whose outcomes each depend on the previous batch; a third of rows share one ID."""
    chained_rows = [
        (batch, f"id{batch + offset}") for batch in range(1000) for offset in (0, 1)
    ]
    return chained_rows + [(chance.randrange(1, 1000), "hot") for _ in range(1000)]


@pytest.mark.parametrize("batches", [random_batches, chained_batches])
def test_ordered_inserts_match_sequential_inserts(spark, batches):
    inserts = batches(random.Random(0))
    rows = [(batch, seq, doc_id) for seq, (batch, doc_id) in enumerate(inserts, 1)]
    feed = make_feed_df(
        spark, *(submission(doc_id, batch) for batch, _, doc_id in rows)
    )
    assert dict(
        collect_tuples(insert.insert_in_order(feed), "seq", "reason")
    ) == simulate_sequential_inserts(rows)


def test_duplicate_json_key_keeps_last_value_in_new_session(spark):
    duplicate_key_row = {
        "batch_id": 1,
        "doc": '{"_id": "a", "sku": "old", "sku": "new"}',
    }
    products = model.as_products(
        make_documents_df(spark.newSession(), duplicate_key_row), ["sku"]
    )
    assert collect_tuples(products, "doc_id", "sku") == [("a", "new")]


def test_variant_stock_preserves_positions_and_uses_first_matching_chart_row(spark):
    sizes = [
        {"size": "M", "quantity": 2},
        "junk",
        {"size": None, "quantity": "3"},
        {"size": "M"},
    ]
    variants = [7, {"color": "red", "sizes_available": sizes}, {"sizes_available": {}}]
    chart = [None, {"chest": 1}, {"size": "M", "chest": 96.5, "waist": "80"}]
    chart.append({"size": "M", "waist": 1})
    documents = make_documents_df(
        spark,
        submission(
            "a", variants=variants, size_guide={"chart": chart}, stock={"qty": 5}
        ),
        submission("b", variants=[{"sizes_available": [{}]}]),
    )
    stock = finds.explode_variant_stock(
        model.as_products(documents, schema=finds.VARIANT_STOCK_SCHEMA)
    )
    assert sorted(collect_tuples(stock)) == [
        ("a", 1, 0, "red", "M", 2, 96.5, None, None, 3),
        ("a", 1, 2, "red", None, None, None, None, None, 3),
        ("a", 1, 3, "red", "M", None, 96.5, None, None, 3),
        ("b", 0, 0, *[None] * 7),
    ]


def test_incremental_load_aborts_batch_at_existing_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    load.append_documents(make_feed_df(spark, submission("a")), table)
    next_feed = make_feed_df(
        spark, *map(submission, ["b", "a", "c", None]), submission("c", batch=2)
    )
    outcomes = sorted(collect_tuples(load.append_documents(next_feed, table)))
    assert outcomes == [(1, 1, 2, 1, 2, "a"), (2, 1, 0, 0, None, None)]
    assert sorted(collect_tuples(table.read(), "doc_id")) == [("a",), ("b",), ("c",)]


def test_product_projections_stay_nested_and_ignore_type_mismatches(spark):
    def make_food_fields(expiry):
        return {
            "category": "Food",
            "specifications": {"batch_info": {"expiry_date": expiry}},
        }

    documents = make_documents_df(
        spark,
        submission(
            "a", sku=5, category="TV", price={"amount": 11, "currency": "INR"}, stock={}
        ),
        submission("b", category="TV", price={"amount": 10, "effective_price": 99}),
        submission("c", category="TV", price={"amount": "99"}),
        submission("d", category="TV", price=99),
        *(
            submission(str(expiry), **make_food_fields(expiry))
            for expiry in ("", "2024-12-31", "2025-01-01", 2020)
        ),
    )
    products = model.as_products(documents)
    price = {"amount": 11, "discount_percent": None, "effective_price": None}
    expected_row = (None, None, None, price, {"available": None}, None)
    assert collect_tuples(finds.find_above_price(products, "TV", 10)) == [expected_row]
    expiring_df = finds.expiring_before(products, "Food", "2025-01-01")
    assert sorted(
        collect_tuples(expiring_df, "specifications.batch_info.expiry_date")
    ) == [("",), ("2024-12-31",)]


def test_stale_price_check_skips_invalid_prices(spark):
    prices = [
        {"amount": 2999, "discount_percent": 40, "effective_price": 1799},
        {"amount": 2999, "discount_percent": 40, "effective_price": 1800},
        {"amount": 50},
        {"amount": -1},
        {"amount": 50, "discount_percent": 10**12},
    ]
    documents = make_documents_df(
        spark, *(submission(str(n), price=p) for n, p in enumerate(prices))
    )
    stale_df = finds.find_stale_prices(
        model.as_products(documents, finds.STALE_PRICES_FIELDS)
    )
    assert sorted(collect_tuples(stale_df, "doc_id", "effective_price")) == [
        ("1", 1799),
        ("2", 50),
    ]


def test_string_and_object_certifications_preserve_positions(spark):
    certifications = [
        "Eco",
        7,
        {"body": "Food Board", "licence_number": 12, "standard": "S1"},
        None,
        "Eco",
    ]
    documents = make_documents_df(
        spark,
        submission("a", certifications=certifications),
        submission("b", certifications="Eco"),
    )
    assert collect_tuples(
        finds.explode_certifications(finds.with_certification_list(documents))
    ) == [
        ("a", 1, "Eco", None, None),
        ("a", 3, "Food Board", None, "S1"),
        ("a", 5, "Eco", None, None),
    ]


def test_field_profile_handles_deep_nesting_and_counts_each_document_once(spark):
    nested_fields = None
    for _ in range(12):
        nested_fields = {"d": nested_fields}
    dotted_fields = {"a.b": 1, "a": {"b": 2}, "list": [{"hidden": 1}]}
    documents = make_documents_df(
        spark,
        submission("x", **nested_fields),
        submission("y", category=7, **dotted_fields),
    )
    stats = {
        row[1:3]: (row[0], *row[3:])
        for row in collect_tuples(profile.profile_fields(documents))
    }
    assert stats[".".join("d" * 12), "null"] == stats["a.b", "number"] == (None, 1, 2)
    assert stats["_id", "string"] == (None, 2, 2)
    assert len(stats) == 12 + 5


def test_schema_evolution_preserves_other_fields_and_accepts_new_columns(
    spark, tmp_path
):
    legacy_row = submission(
        "a", manufacturer="Acme", stock={"qty": 3, "bin": 4}, price=9, extra=[None]
    )
    table = StoredTable(spark, str(tmp_path))
    evolved_df = evolve.append_evolved(table, make_documents_df(spark, legacy_row))
    ((doc, migrated),) = collect_tuples(evolved_df, "doc", "migrated")
    assert migrated and json.loads(doc) == {
        "_id": "a",
        "brand": "Acme",
        "stock": {"quantity": 3, "bin": 4},
        "price": {"currency": "INR", "discount_percent": 0, "former_value": 9},
        "extra": [None],
    }
    assert collect_tuples(evolve.evolve_schema(evolved_df), "doc", "migrated") == [
        (doc, False)
    ]

    next_batch = make_documents_df(spark, legacy_row, submission("b", eco="A"))
    extended_schema = f"{model.COMMON_SCHEMA}, eco_score string"
    combined_df = evolve.append_evolved(
        table, next_batch, {"eco": "eco_score"}, {}, extended_schema
    )
    actual = sorted(collect_tuples(combined_df, "doc_id", "brand", "eco_score"))
    assert actual == [("a", "Acme", None), ("b", None, "A")]


def test_each_category_gets_its_own_partition(spark, tmp_path):
    categories = [
        "TV",
        "tv",
        "",
        None,
        "a/b=c",
        "जल",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    documents = make_documents_df(
        spark, *(submission(str(c), category=c) for c in categories)
    )
    products = model.as_products(documents, layout.LOOKUP_FIELDS)
    collection = layout.open_collection(spark, str(tmp_path)).write(
        layout.by_category(products)
    )
    assert len(collection.parts) == len(categories)
    for category in categories:
        result = layout.look_up(collection.read(), category)
        assert collect_tuples(result, "category") == [(category,)]
        assert "PartitionFilters: [isnotnull(shelf" in get_physical_plan(result)


def test_files_hold_descending_price_ranges_and_price_filter_is_pushed_down(
    spark, tmp_path, at_scale
):
    amounts = random.Random(0).sample(range(1000), 200)
    submissions = [
        submission(str(n), category="TV", price={"amount": n}) for n in amounts
    ]
    products = model.as_products(
        make_documents_df(spark, *submissions), layout.LOOKUP_FIELDS
    )
    table = layout.open_collection(spark, str(tmp_path))
    collection = table.write(layout.partition_by_category_and_price(products)).read()
    files = [
        pq.ParquetFile(urlparse(uri).path).read(["price"])
        for uri in collection.inputFiles()
    ]
    amounts_per_file = sorted(
        ([p["amount"] for p in f["price"].to_pylist()] for f in files), reverse=True
    )
    assert len(amounts_per_file) > 1 and sum(amounts_per_file, []) == sorted(
        amounts, reverse=True
    )
    result = layout.look_up(collection, "TV", 100, 200)
    assert result.count() == sum(100 <= amount <= 200 for amount in amounts)
    assert "GreaterThanOrEqual(price.amount,100)" in get_physical_plan(result)


@pytest.fixture
def shop(spark, tmp_path) -> str:
    price = {"amount": 30000, "discount_percent": 5}
    product = {"sku": "J", "category": "Electronics", "price": price}
    submissions = [
        submission("b", **product),
        submission(
            "a", **product, promotional_discount={"old": True}, unknown={"kept": 1}
        ),
        {"batch_id": 1, "doc": "[]"},
        submission("a"),
        submission("c"),
    ]
    return write_tables(
        spark, tmp_path, catalog_feed=add_row_numbers(submissions, "seq")
    )


def test_load_updates_one_document_and_recovers_from_interruption(
    spark, shop, stop_before_publishing
):
    def run_load():
        feed_path = f"{shop}/catalog_feed.parquet"
        return load.load_catalog(spark, feed_path, shop, "J", END_OF_SEASON, now=NOW)

    def read_output(name):
        return StoredTable(spark, f"{shop}/{name}").read()

    stop_before_publishing("products", after_writes=1)
    with pytest.raises(InterruptedError):
        run_load()
    promoted_doc, unchanged_doc = (
        json.loads(doc)
        for _, doc in sorted(collect_tuples(run_load(), "doc_id", "doc"))
    )
    assert promoted_doc.pop("promotional_discount").keys() == set(END_OF_SEASON._fields)
    expected_diff = {
        "_id": "a",
        "unknown": {"kept": 1},
        "updated_at": "2025-02-01T08:30:00Z",
    }
    assert promoted_doc == unchanged_doc | expected_diff
    assert collect_tuples(read_output("load_summary")) == [(2, 1, 1)]
    reasons = {3: "not_a_document", 4: "duplicate_id", 5: "after_duplicate"}
    assert (
        dict(collect_tuples(read_output("rejected_documents"), "seq", "reason"))
        == reasons
    )
    assert bag(read_output("premium_products"), "sku") == {("J",): 2}


def test_set_promotion_returns_updated_fields_and_does_not_upsert(spark, shop):
    result = queries.catalog_set_promotion(spark, shop, "J", now=NOW)
    assert collect_tuples(result) == [(1, 1, "a", END_OF_SEASON._asdict(), 5, NOW)]
    assert collect_tuples(queries.catalog_set_promotion(spark, shop, "?")) == [
        (0, 0, *[None] * 4)
    ]
