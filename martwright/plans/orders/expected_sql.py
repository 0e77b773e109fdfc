"""Expected results of the order queries, written independently in DuckDB SQL over the raw tables."""

from itertools import permutations

from martwright.plans.orders.model import ENTITIES, FLAT_COLUMNS, MAX_LENGTHS

_ATTRIBUTES = [
    (e.name, e.key, attribute) for e in ENTITIES for attribute in e.attributes
]


def _union_all(selects) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def _most_frequent_value(key: str, column: str) -> str:
    return f"""(SELECT f.{column} FROM orders_flat f
        WHERE f.{key} = ids.id AND f.{column} IS NOT NULL
        GROUP BY f.{column} ORDER BY count(*) DESC, f.{column} LIMIT 1)"""


def _latest_entry_value(key: str, column: str) -> str:
    return f"""(SELECT m.{column} FROM master_entries m
        WHERE m.{key} = ids.id AND m.{column} IS NOT NULL ORDER BY m.entry_no DESC LIMIT 1)"""


def _distinct_ids(key: str, *tables: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT {key} AS id FROM {table}" for table in tables
    )
    return f"(SELECT DISTINCT id FROM ({union_sql}) WHERE id IS NOT NULL) ids"


def _resolved_entity_cte(entity) -> str:
    select_list = ", ".join(
        f"coalesce({_latest_entry_value(entity.key, name)}, {_most_frequent_value(entity.key, name)}) AS {name}"
        for name in entity.attributes
    )
    ids_subquery = _distinct_ids(entity.key, "orders_flat", "master_entries")
    return f"{entity.name}s AS (SELECT id AS {entity.key}, {select_list} FROM {ids_subquery})"


_TABLES = f"""
WITH placed AS (
    SELECT order_id, customer_id, product_id, sales_rep_id, quantity,
           unit_price AS order_unit_price, order_date
    FROM orders_flat
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND sales_rep_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
), {", ".join(map(_resolved_entity_cte, ENTITIES))}
"""

NORMALIZED_ORDERS = _TABLES + "SELECT * FROM placed"

PRODUCTS_WITH_CATEGORIES = f"""{_TABLES}
SELECT product_id, product_name,
       CASE WHEN category IS NOT NULL THEN dense_rank() OVER (ORDER BY category NULLS LAST) END
           AS category_id,
       category AS category_name, unit_price
FROM products"""

CITY_CUSTOMER_TOTALS = f"""{_TABLES}
SELECT customer_id, customer_name, customer_email,
       coalesce(sum(quantity * order_unit_price::DECIMAL(21,2)), 0) AS total_order_value
FROM customers LEFT JOIN placed USING (customer_id)
WHERE customer_city = 'Mumbai' GROUP BY ALL"""

TOP_PRODUCTS_BY_QUANTITY = f"""{_TABLES}
SELECT product_id, product_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM products JOIN placed USING (product_id) GROUP BY ALL
ORDER BY total_quantity_sold DESC, product_name NULLS LAST, product_id LIMIT 3"""

REP_UNIQUE_CUSTOMERS = f"""{_TABLES}
SELECT sales_rep_id, sales_rep_name, sales_rep_email,
       count(DISTINCT customer_id) AS unique_customers_handled
FROM sales_reps LEFT JOIN placed USING (sales_rep_id) GROUP BY ALL"""

HIGH_VALUE_ORDERS = f"""{_TABLES}
SELECT order_id, order_date, customer_name, product_name, quantity, order_unit_price,
       (quantity * order_unit_price::DECIMAL(21,2))::DECIMAL(21,2) AS order_total_value
FROM placed JOIN customers USING (customer_id) JOIN products USING (product_id)
WHERE order_total_value > 10000"""

NEVER_ORDERED_PRODUCTS = f"""{_TABLES}
SELECT product_id, product_name, category AS category_name, unit_price
FROM products ANTI JOIN placed USING (product_id)"""

PURGED_ORDERS_BY_CUSTOMER = f"""{_TABLES}
SELECT customer_id,
       count(*) FILTER (order_date < DATE '2023-01-01') AS orders_deleted,
       count(*) FILTER (order_date >= DATE '2023-01-01') AS orders_kept
FROM customers LEFT JOIN placed USING (customer_id) GROUP BY ALL"""

CANONICAL_VALUES = _union_all(
    f"""SELECT '{entity}' AS entity, id AS entity_id, '{column}' AS attribute,
               winner::VARCHAR AS canonical_value,
               count(*) FILTER ({column} = winner) AS supporting_rows,
               count(*) FILTER ({column} <> winner) AS other_rows
        FROM (SELECT id, {_most_frequent_value(key, column)} AS winner FROM {_distinct_ids(key, "orders_flat")})
        JOIN orders_flat ON {key} = id GROUP BY ALL"""
    for entity, key, column in _ATTRIBUTES
)

CONFLICTING_VALUES = _union_all(f"""SELECT * FROM (
            SELECT '{entity}' AS entity, {key} AS entity_id, '{column}' AS attribute,
                   {column}::VARCHAR AS "variant", count(*) AS row_count,
                   min(line_no) AS first_line_no,
                   count(*) OVER (PARTITION BY {key}) AS variant_count
            FROM orders_flat WHERE {key} IS NOT NULL AND {column} IS NOT NULL
            GROUP BY {key}, {column})
        WHERE variant_count > 1""" for entity, key, column in _ATTRIBUTES)

NON_CANONICAL_CELLS = _union_all(
    f"""SELECT line_no, '{column}' AS attribute, order_id, '{entity}' AS entity, id AS entity_id,
               {column}::VARCHAR AS found_value, winner::VARCHAR AS canonical_value
        FROM (SELECT id, {_most_frequent_value(key, column)} AS winner FROM {_distinct_ids(key, "orders_flat")})
        JOIN orders_flat ON {key} = id WHERE {column} <> winner"""
    for entity, key, column in _ATTRIBUTES
)

MASTER_ENTRY_CHANGES = _union_all(
    f"""SELECT * FROM (
            SELECT '{entity}' AS entity, id AS entity_id, '{column}' AS attribute,
                   CASE WHEN id IN (SELECT {key} FROM orders_flat) THEN 'update' ELSE 'insert' END
                       AS action,
                   {_most_frequent_value(key, column)}::VARCHAR AS old_value,
                   {_latest_entry_value(key, column)}::VARCHAR AS new_value
            FROM {_distinct_ids(key, "master_entries")})
        WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value"""
    for entity, key, column in _ATTRIBUTES
)

ENTITIES_LOST_BY_PURGE = _union_all(
    f"""SELECT '{e.name}' AS entity, {e.key} AS entity_id, count(*) AS purged_rows,
               max(order_date) AS last_order_date
        FROM orders_flat WHERE {e.key} IS NOT NULL GROUP BY {e.key}
        HAVING count(*) = count(*) FILTER (order_date < DATE '2023-01-01')"""
    for e in ENTITIES
)

ENTITIES_WITHOUT_ORDER_ROWS = _union_all(
    f"""SELECT '{e.name}' AS entity, id AS entity_id,
               {_latest_entry_value(e.key, e.attributes[0])} AS entity_name,
               (SELECT count(*) FROM master_entries WHERE {e.key} = id) AS entries
        FROM {_distinct_ids(e.key, "master_entries")}
        WHERE NOT EXISTS (SELECT 1 FROM orders_flat WHERE {e.key} = id)"""
    for e in ENTITIES
)

COLUMN_DEPENDENCIES = _union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
               coalesce(sum(total), 0)::BIGINT AS rows_checked, count(*) AS determinant_values,
               count(*) FILTER (kinds > 1) AS violating_values,
               coalesce(sum(total - most), 0)::BIGINT AS violating_rows,
               count(*) FILTER (kinds > 1) = 0 AS holds
        FROM (SELECT sum(n) AS total, max(n) AS most, count(*) AS kinds
              FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM orders_flat
                    WHERE {determinant} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY ALL)
              GROUP BY {determinant})"""
    for determinant, dependent in permutations(FLAT_COLUMNS, 2)
)

_INSERT_START_DATE = "DATE '2024-01-01'"

_UNKNOWN_ENTITY = " ".join(
    f"""WHEN NOT EXISTS (SELECT 1 FROM earlier e WHERE e.{entity.key} = f.{entity.key})
         AND NOT EXISTS (SELECT 1 FROM master_entries m WHERE m.{entity.key} = f.{entity.key})
        THEN 'unknown_{entity.name}'""" for entity in ENTITIES
)

INSERT_OUTCOMES = f"""
WITH flat AS (
    SELECT *, CASE WHEN order_id || customer_id || product_id || sales_rep_id IS NULL
                     OR quantity IS NULL OR unit_price IS NULL OR order_date IS NULL
                       THEN 'missing_value'
                   WHEN quantity <= 0 OR unit_price <= 0 THEN 'not_positive' END AS flaw
    FROM orders_flat
), earlier AS (SELECT * FROM flat WHERE order_date < {_INSERT_START_DATE}
), offered AS (
    SELECT line_no, order_id,
           CASE WHEN flaw IS NOT NULL THEN flaw {_UNKNOWN_ENTITY}
                WHEN order_id IN (SELECT order_id FROM earlier WHERE flaw IS NULL)
                    THEN 'already_stored' END AS refusal
    FROM flat f WHERE order_date IS NULL OR order_date >= {_INSERT_START_DATE})
SELECT line_no, order_id, reason IS NULL AS inserted, reason FROM (
    SELECT *, coalesce(refusal, if(line_no > min(line_no) OVER (PARTITION BY order_id, refusal),
                                   'duplicate', NULL)) AS reason
    FROM offered)"""

ENTITY_RULE_VIOLATIONS = _TABLES + _union_all(
    f"""SELECT '{entity}' AS entity, {key} AS entity_id, '{column}' AS attribute, '{rule}' AS rule
        FROM (SELECT *, count({column}) OVER (PARTITION BY {column}) AS holders FROM {entity}s)
        WHERE {predicate}"""
    for entity, key, column in _ATTRIBUTES
    for rule, predicate in [
        ("not_null", f"{column} IS NULL"),
        (
            ("max_length", f"length({column}) > {MAX_LENGTHS[column]}")
            if column in MAX_LENGTHS
            else ("positive", f"{column} <= 0")
        ),
        ("unique", "holders > 1" if column.endswith("email") else "false"),
    ]
)

ROW_RULE_VIOLATIONS = _union_all(
    f"""SELECT line_no, '{column}' AS column_name, '{rule}' AS rule, order_id
        FROM orders_flat WHERE {predicate.format(column)}"""
    for rule, predicate, columns in [
        ("not_null", "{} IS NULL", FLAT_COLUMNS),
        ("positive", "{} <= 0", ["quantity", "unit_price"]),
        ("max_length", "length({}) > 100", ["customer_city", "category"]),
        (
            "max_length",
            "length({}) > 150",
            ["customer_name", "product_name", "sales_rep_name"],
        ),
        (
            "max_length",
            "length({}) > 255",
            ["customer_email", "sales_rep_email", "office_address"],
        ),
    ]
    for column in columns
)

KEY_COLLISIONS = _union_all(
    f"""SELECT '{column}' AS column_name, {column} AS key_value, count({count_expr}) AS holders,
               min(line_no) AS first_line_no
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING holders > 1"""
    for table, column, count_expr in [
        ("orders_flat", "order_id", "*"),
        ("retail_transactions", "transaction_id", "*"),
        ("orders_flat", "customer_email", "DISTINCT customer_id"),
        ("orders_flat", "sales_rep_email", "DISTINCT sales_rep_id"),
    ]
)
