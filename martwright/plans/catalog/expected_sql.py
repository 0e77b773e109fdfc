"""Independent DuckDB reference SQL for the catalog queries, run against the raw feed."""


def text_at(path: str, source: str = "j") -> str:
    """Build SQL that extracts the string at a dotted path, or null for any other JSON type."""
    return f"CASE WHEN json_type({source}, '$.{path}') = 'VARCHAR' THEN {source} ->> '$.{path}' END"


def _number_at(path: str, source: str = "j") -> str:
    return f"""CASE WHEN json_type({source}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({source} ->> '$.{path}')::DOUBLE END"""


def whole_at(path: str, source: str = "j") -> str:
    """Build SQL that extracts the integer at a dotted path, or null for any other value."""
    return f"""CASE WHEN {_number_at(path, source)} % 1 = 0
        THEN try_cast({source} ->> '$.{path}' AS BIGINT) END"""


def _unnest_objects_at(table: str, path: str, source: str = "j") -> str:
    return f"""(SELECT holder.*, item.key::INT AS place, item.value AS object
        FROM (SELECT * FROM {table} WHERE json_type({source}, '$.{path}') = 'ARRAY') holder,
             json_each({source}, '$.{path}') item
        WHERE item.type = 'OBJECT')"""


def _boolean_at(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') = 'BOOLEAN' THEN (j ->> '$.{path}')::BOOLEAN END"


def _object_at(path: str, **readers) -> str:
    fields = ", ".join(
        f"{name} := {read(f'{path}.{name}')}" for name, read in readers.items()
    )
    return (
        f"CASE WHEN json_type(j, '$.{path}') = 'OBJECT' THEN struct_pack({fields}) END"
    )


DOCUMENTS = f"""
WITH RECURSIVE submitted AS (
    SELECT *, {text_at("_id")} AS doc_id, {text_at("sku")} AS sku,
           {text_at("category")} AS category, {whole_at("price.amount")} AS amount
    FROM (SELECT seq, batch_id, CASE WHEN json_valid(doc) THEN doc::JSON END AS j
          FROM catalog_feed)
), versions AS (SELECT * FROM submitted WHERE doc_id IS NOT NULL)"""

_COLLECTION = f"""{DOCUMENTS}, collection AS (
    SELECT * FROM versions QUALIFY seq = min(seq) OVER (PARTITION BY doc_id))"""

# Simulate sequential batch inserts with a recursive CTE that accumulates the inserted IDs.
_INSERTED = f"""{DOCUMENTS}, batches AS (
    SELECT row_number() OVER (ORDER BY batch_id) AS turn, batch_id,
           list(doc_id ORDER BY seq) AS ids, list(seq ORDER BY seq) AS seqs
    FROM versions GROUP BY batch_id
), inserts(turn, batch_id, stop_seq, held) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT turn, batch_id, seqs[stop], list_concat(held, ids[1:coalesce(stop - 1, len(ids))])
    FROM (SELECT b.*, held, list_position(list_transform(ids, lambda id, i:
                     list_contains(held, id) OR list_position(ids, id) < i), true) AS stop
          FROM inserts JOIN batches b ON b.turn = inserts.turn + 1)
), outcomes AS (SELECT submitted.*, stop_seq FROM submitted LEFT JOIN inserts USING (batch_id))"""

BATCH_OUTCOMES = f"""{_INSERTED}
SELECT batch_id, count(doc_id) FILTER (stop_seq IS NULL OR seq < stop_seq) AS inserted,
       count(doc_id) FILTER (seq >= stop_seq) AS not_inserted, count(*) - count(doc_id) AS skipped,
       stop_seq, min(doc_id) FILTER (seq = stop_seq) AS duplicate_id
FROM outcomes GROUP BY batch_id, stop_seq"""

LOADED_COLLECTION = f"""{_INSERTED}
SELECT doc_id, seq, sku, category, amount,
       {whole_at("price.discount_percent")} AS discount_percent,
       if(promoted, 55, {whole_at("promotional_discount.discount_percent")}) AS promo_percent,
       if(promoted, 'EOS55', {text_at("promotional_discount.promo_code")}) AS promo_code
FROM (SELECT *, doc_id = min(doc_id) FILTER (sku = 'CLTH-JKT-00389') OVER () AS promoted
      FROM outcomes WHERE doc_id IS NOT NULL AND (stop_seq IS NULL OR seq < stop_seq))"""

_PRICE = _object_at(
    "price", amount=whole_at, discount_percent=whole_at, effective_price=whole_at
)

PRODUCTS_ABOVE_PRICE = f"""{_COLLECTION}
SELECT sku, {text_at("name")} AS name, {text_at("brand")} AS brand, {_PRICE} AS price,
       {_object_at("stock", available=_boolean_at)} AS stock,
       {_object_at("ratings", average=_number_at)} AS ratings
FROM collection WHERE category = 'Electronics' AND amount > 20000"""


def _batch_info_at(path: str) -> str:
    return _object_at(path, batch_number=text_at, expiry_date=text_at)


EXPIRING_PRODUCTS = f"""{_COLLECTION}
SELECT sku, {text_at("name")} AS name, {text_at("brand")} AS brand,
       {_object_at("stock", quantity=whole_at)} AS stock,
       {_object_at("specifications", batch_info=_batch_info_at)} AS specifications
FROM collection
WHERE category = 'Groceries' AND {text_at("specifications.batch_info.expiry_date")} < '2025-01-01'
"""

CATEGORY_SUMMARY = f"""{_COLLECTION}
SELECT category, count(*) AS documents,
       count(*) FILTER ({_boolean_at("stock.available")}) AS available_documents,
       min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM collection GROUP BY category"""

PRICE_LISTING = f"""{_COLLECTION}
SELECT doc_id, category, sku, amount,
       rank() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST, doc_id) AS list_position
FROM collection"""

PRODUCTS_IN_PRICE_RANGE = f"""{_COLLECTION}
SELECT doc_id, sku, amount, {_boolean_at("stock.available")} AS available
FROM collection WHERE category = 'Electronics' AND amount BETWEEN 5000 AND 20000"""

STALE_PRICES = f"""{_COLLECTION}
SELECT *, ((amount::HUGEINT * (100 - discount_percent) + 50) // 100)::BIGINT AS effective_price
FROM (SELECT doc_id, sku, amount,
             coalesce({whole_at("price.discount_percent")}, 0) AS discount_percent,
             {whole_at("price.effective_price")} AS stored_price
      FROM collection WHERE amount >= 0 AND discount_percent BETWEEN 0 AND 100)
WHERE stored_price IS DISTINCT FROM effective_price"""

EVOLVED_FIELDS = f"""{_COLLECTION}
SELECT doc_id, coalesce(new_brand, old_brand) AS brand,
       coalesce(new_quantity, old_quantity) AS stock_quantity,
       coalesce(given_currency, 'INR') AS currency, coalesce(given_discount, 0) AS discount_percent,
       (new_brand IS NULL AND old_brand IS NOT NULL)
           OR (new_quantity IS NULL AND old_quantity IS NOT NULL)
           OR given_currency IS NULL OR given_discount IS NULL AS migrated
FROM (SELECT doc_id, {text_at("brand")} AS new_brand, {text_at("manufacturer")} AS old_brand,
             {whole_at("stock.quantity")} AS new_quantity, {whole_at("stock.qty")} AS old_quantity,
             {text_at("price.currency")} AS given_currency,
             {whole_at("price.discount_percent")} AS given_discount
      FROM collection)"""

FIELD_PROFILE = f"""{_COLLECTION}, nodes(doc_id, category, path, node) AS (
    SELECT doc_id, category, NULL::VARCHAR, j FROM collection
    UNION ALL
    SELECT doc_id, category, concat_ws('.', n.path, field.key), field.value
    FROM (SELECT * FROM nodes WHERE json_type(node) = 'OBJECT') n, json_each(node) field)
SELECT category, path,
       CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(DISTINCT doc_id) AS documents,
       (SELECT count(*) FROM collection WHERE category IS NOT DISTINCT FROM nodes.category)
           AS category_documents
FROM nodes WHERE path IS NOT NULL GROUP BY 1, 2, 3"""

CERTIFICATIONS = f"""{_COLLECTION}
SELECT doc_id, item.key::INT + 1 AS item_no,
       if(item.type = 'VARCHAR', item.value ->> '$', {text_at("body", "item.value")}) AS body,
       {text_at("licence_number", "item.value")} AS licence_number,
       {text_at("standard", "item.value")} AS standard
FROM (SELECT * FROM collection WHERE json_type(j, '$.certifications') = 'ARRAY'),
     json_each(j, '$.certifications') item
WHERE item.type IN ('VARCHAR', 'OBJECT')"""

VARIANT_STOCK = f"""{_COLLECTION}, variants AS (
    SELECT doc_id, place AS variant_no, object AS v,
           coalesce({whole_at("stock.quantity")}, {whole_at("stock.qty")}) AS stated
    FROM {_unnest_objects_at("collection", "variants")}
), offers AS (
    SELECT doc_id, variant_no, place AS size_no, {text_at("color", "v")} AS color,
           {text_at("size", "object")} AS size, {whole_at("quantity", "object")} AS quantity, stated
    FROM {_unnest_objects_at("variants", "sizes_available", "v")}
), chart AS (
    SELECT doc_id, {text_at("size", "object")} AS size, arg_min(object, place) AS c
    FROM {_unnest_objects_at("collection", "size_guide.chart")} GROUP BY ALL)
SELECT offers.* EXCLUDE (stated), {_number_at("chest", "c")} AS chest,
       {_number_at("waist", "c")} AS waist, {_number_at("length", "c")} AS length,
       (stated - coalesce(sum(quantity) OVER (PARTITION BY doc_id), 0))::BIGINT AS stock_difference
FROM offers LEFT JOIN chart USING (doc_id, size)"""
