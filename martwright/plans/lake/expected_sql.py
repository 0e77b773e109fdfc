"""Expected results of the lake queries, written independently in DuckDB SQL over the raw tables."""

from martwright.plans.warehouse.expected_sql import exact_ratio

CUSTOMER_ORDER_COUNTS = """
SELECT c.customer_id, name AS customer_name, city, count(order_id) AS total_orders
FROM lake_customers c LEFT JOIN lake_orders USING (customer_id) GROUP BY ALL"""

_SPENDING = f"""
SELECT customer_id, name AS customer_name, city, count(order_id) AS order_count,
       sum(total_amount)::BIGINT AS total_order_value,
       ({exact_ratio("sum(total_amount)", "nullif(count(total_amount), 0)")})::DECIMAL(22,2)
           AS avg_order_value
FROM lake_customers JOIN lake_orders USING (customer_id) GROUP BY 1, 2, 3"""

TOP_CUSTOMERS = f"""{_SPENDING}
ORDER BY total_order_value DESC NULLS LAST, customer_id, customer_name, city LIMIT 3"""

TOP_CUSTOMERS_WITH_TIES = f"""{_SPENDING}
QUALIFY dense_rank() OVER (ORDER BY total_order_value DESC NULLS LAST) <= 3"""

CITY_PRODUCTS = """
SELECT DISTINCT name AS customer_name, city, product_id, product_name, category, unit_price
FROM lake_customers JOIN lake_orders USING (customer_id) JOIN lake_line_items USING (order_id)
WHERE city = 'Bangalore'"""

UNRECONCILED_ORDERS = """
WITH stated AS (
    SELECT order_id, max(total_amount) AS total_amount, max(num_items) AS num_items
    FROM lake_orders WHERE order_id IS NOT NULL GROUP BY order_id
), compared AS (
    SELECT stated.*, coalesce(sum(total_price), 0) AS item_total, count(i.order_id) AS item_count
    FROM stated LEFT JOIN (SELECT DISTINCT * FROM lake_line_items) i ON i.order_id = stated.order_id
    GROUP BY ALL)
SELECT *, coalesce(abs(total_amount - item_total) <= 0.5, false) AS amount_ok,
       coalesce(num_items = item_count, false) AS count_ok
FROM compared WHERE NOT amount_ok OR NOT count_ok"""

ORPHANED_KEYS = """
SELECT 'lake_orders' AS child_table, customer_id AS missing_key, count(*) AS child_rows
FROM lake_orders ANTI JOIN lake_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'lake_line_items', order_id, count(*)
FROM lake_line_items ANTI JOIN lake_orders USING (order_id)
WHERE order_id IS NOT NULL GROUP BY order_id"""
