"""Expected results of the fraud queries, computed independently in DuckDB SQL from the raw tables."""

from martwright.plans.warehouse.expected_sql import VALIDATED_ROWS

_RINGS = f"""{VALIDATED_ROWS.replace("WITH", "WITH RECURSIVE", 1)}, sales AS (
    SELECT DISTINCT ON (transaction_id) * FROM valid
    ORDER BY transaction_id, export_date DESC, line_no DESC
), held AS (
    SELECT * FROM customer_identifiers WHERE trim(customer_id, ' ') <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b USING (identifier_id) WHERE a.customer_id <> b.customer_id
), reached(customer_id, start) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION SELECT other, start FROM reached JOIN links ON one = customer_id WHERE other > start
), members AS (
    SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size
    FROM (SELECT customer_id, min(start) AS ring_id FROM reached GROUP BY customer_id))"""

RINGS_WITH_FRAUD = f"""{_RINGS}, culprits AS (
    SELECT customer_id, count(*) AS frauds, sum(amount) AS amount FROM sales
    WHERE transaction_id IN (SELECT transaction_id FROM fraud_reviews WHERE is_fraud)
    GROUP BY customer_id
), walked(customer_id, hops) USING KEY (customer_id) AS (
    SELECT customer_id, 0 FROM culprits
    UNION ALL
    SELECT DISTINCT other, hops + 1 FROM walked JOIN links ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.walked))
SELECT members.*, coalesce(frauds, 0) AS fraud_sales,
       coalesce(sum(amount) OVER (PARTITION BY ring_id), 0)::DECIMAL(38,2) AS ring_fraud_amount,
       hops AS hops_to_fraud
FROM members LEFT JOIN culprits USING (customer_id) LEFT JOIN walked USING (customer_id)"""

# The columns of the scored sales that do not depend on the learned weights.
SALE_FEATURES = f"""{_RINGS}
SELECT transaction_id, sale_date, customer_id, store_name, units_sold,
       amount::DECIMAL(14,2) AS total_sale_amount,
       count(*) OVER (PARTITION BY customer_id, sale_date) AS day_sales,
       count(*) OVER (PARTITION BY customer_id ORDER BY sale_date
                      RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS week_sales,
       coalesce(ring_size, 1) AS ring_size
FROM sales LEFT JOIN members USING (customer_id)"""
