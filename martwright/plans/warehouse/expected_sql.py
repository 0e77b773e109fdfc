"""Independent DuckDB SQL that computes the expected warehouse query results from the raw tables."""


def exact_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded HALF_UP to two decimals. The denominator must be positive."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"(({denominator}) * 100)::HUGEINT"
    return f"(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor})))::DECIMAL(36) * 0.01"


def _clean_category(column: str) -> str:
    title_cased = rf"""array_to_string(list_transform(regexp_extract_all({column}, '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), '')"""
    return (
        f"CASE WHEN {title_cased} = 'Grocery' THEN 'Groceries' ELSE {title_cased} END"
    )


VALIDATED_ROWS = rf"""
WITH shaped AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d?-\d\d?') THEN 'YYYY-MM-DD'
                   WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{{4}}') THEN 'DD-MM-YYYY'
                   WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{{4}}') THEN 'DD/MM/YYYY'
              END AS form
    FROM retail_transactions
), dated AS (
    SELECT *, CASE WHEN date_text LIKE '%0000%' THEN NULL
                   WHEN form = 'YYYY-MM-DD' THEN try_strptime(date_text, '%Y-%m-%d')
                   WHEN form = 'DD-MM-YYYY' THEN try_strptime(date_text, '%d-%m-%Y')
                   WHEN form = 'DD/MM/YYYY' THEN try_strptime(date_text, '%d/%m/%Y')
              END::DATE AS sale_date,
           units_sold * unit_price::DECIMAL(24,2) AS amount,
           CASE WHEN export_date < DATE '2024-01-01' THEN 1
                WHEN export_date < DATE '2024-04-01' THEN 2 ELSE 3 END AS load_no
    FROM shaped
), judged AS (
    SELECT *, strftime(sale_date, '%Y%m%d')::INT AS date_key,
           CASE WHEN sale_date IS NULL THEN 'bad_date'
                WHEN (trim(transaction_id, ' ') <> '' AND trim(store_name, ' ') <> ''
                      AND trim(product_name, ' ') <> '' AND trim(category, ' ') <> ''
                      AND trim(customer_id, ' ') <> '' AND amount IS NOT NULL) IS NOT TRUE
                    THEN 'missing_value'
                WHEN units_sold <= 0 OR unit_price <= 0 THEN 'not_positive'
                WHEN amount >= 1000000000000 THEN 'overflow' END AS reason
    FROM dated
), valid AS (SELECT * FROM judged WHERE reason IS NULL)"""

_TABLES = f"""{VALIDATED_ROWS}, sales AS (
    SELECT * FROM valid QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), cities AS (
    SELECT store_name, min(store_city) AS city FROM retail_transactions
    WHERE trim(store_name, ' ') <> '' AND trim(store_city, ' ') <> ''
    GROUP BY store_name HAVING count(DISTINCT store_city) = 1
), stores AS (
    SELECT rank() OVER (ORDER BY store_name) AS store_key, store_name, city, state, region
    FROM (SELECT DISTINCT store_name FROM sales)
    LEFT JOIN cities USING (store_name) LEFT JOIN city_regions USING (city)
), products AS (
    SELECT rank() OVER (ORDER BY product_name) AS product_key, product_name,
           {_clean_category("category")} AS product_category, unit_price AS catalogue_price
    FROM (SELECT DISTINCT ON (product_name) * FROM sales
          ORDER BY product_name, sale_date DESC, transaction_id DESC)
), months AS (
    SELECT year(sale_date)::SMALLINT AS year, monthname(sale_date) AS month_name,
           month(sale_date)::SMALLINT AS month_number, sum(amount) AS revenue,
           sum(units_sold)::BIGINT AS units
    FROM sales GROUP BY ALL
), store_totals AS (
    SELECT store_name, city, region, sum(amount) AS total_revenue, count(*) AS total_transactions,
           ({exact_ratio("sum(amount)", "count(*)")})::DECIMAL(14,2) AS avg_basket_value,
           sum(units_sold)::BIGINT AS total_units_sold
    FROM sales JOIN stores USING (store_name) GROUP BY store_name, city, region
)
"""

TRANSACTION_PROFILE = f"""{_TABLES}
SELECT *, row_count / total_rows AS share FROM (
    SELECT 'date_format' AS profile, if(sale_date IS NULL, 'unparsed', form) AS item,
           count(*) AS row_count, (SELECT count(*) FROM dated) AS total_rows
    FROM dated GROUP BY item
    UNION ALL
    SELECT 'category', category, count(*), (SELECT count(*) FROM dated) FROM dated GROUP BY category
    UNION ALL
    SELECT 'blank_city', store_name, count(*) FILTER (coalesce(trim(store_city, ' '), '') = ''),
           count(*)
    FROM dated GROUP BY store_name)"""

STORE_CITY_CONFLICTS = """
SELECT * FROM (
    SELECT store_name, store_city, count(*) AS row_count,
           count(*) OVER (PARTITION BY store_name) AS cities_of_store,
           count(*) OVER (PARTITION BY store_city) AS stores_in_city
    FROM retail_transactions WHERE trim(store_name, ' ') <> '' AND trim(store_city, ' ') <> ''
    GROUP BY store_name, store_city)
WHERE cities_of_store > 1 OR stores_in_city > 1"""

CLEANED_TRANSACTIONS = f"""{_TABLES}
SELECT line_no, transaction_id, sale_date, store_name,
       if(trim(dated.store_city, ' ') <> '', dated.store_city, city) AS store_city,
       coalesce(trim(dated.store_city, ' '), '') = '' AND city IS NOT NULL AS city_imputed,
       product_name, {_clean_category("dated.category")} AS category, units_sold, unit_price,
       customer_id
FROM dated LEFT JOIN cities USING (store_name) WHERE sale_date IS NOT NULL"""

REJECTED_TRANSACTIONS = f"""{_TABLES}
SELECT line_no, transaction_id, date_text, coalesce(reason, 'duplicate') AS reason
FROM judged ANTI JOIN sales USING (line_no)"""

DATE_DIMENSION = f"""{_TABLES}
SELECT DISTINCT date_key, sale_date AS full_date, day(sale_date)::SMALLINT AS day_of_month,
       month(sale_date)::SMALLINT AS month_number, monthname(sale_date) AS month_name,
       year(sale_date)::SMALLINT AS year, week(sale_date)::SMALLINT AS week_of_year,
       quarter(sale_date)::SMALLINT AS quarter, dayname(sale_date) AS day_name,
       isodow(sale_date) > 5 AS is_weekend
FROM sales"""

STORE_DIMENSION = f"""{_TABLES}
SELECT store_key, printf('STR%03d', store_key) AS store_id, store_name, city, state, region
FROM stores"""

PRODUCT_DIMENSION = f"""{_TABLES}
SELECT product_key, printf('PRD%03d', product_key) AS product_id, product_name,
       product_category AS category, catalogue_price
FROM products"""

CUSTOMER_DIMENSION = f"""{_TABLES}
SELECT rank() OVER (ORDER BY customer_id) AS customer_key, customer_id
FROM (SELECT DISTINCT customer_id FROM sales)"""

CUSTOMER_KEYS_BY_LOAD = f"""{_TABLES}
SELECT customer_id, rank() OVER (ORDER BY min(load_no), customer_id) AS customer_key,
       min(load_no) AS first_load
FROM sales GROUP BY customer_id"""


def _join_initial_load_keys(natural_key: str, surrogate_key: str) -> str:
    return f"""LEFT JOIN (SELECT {natural_key}, rank() OVER (ORDER BY {natural_key}) AS {surrogate_key}
        FROM sales WHERE load_no = 1 GROUP BY {natural_key}) USING ({natural_key})"""


RESOLVED_LATER_SALES = f"""{_TABLES}
SELECT transaction_id, date_key, store_key, product_key, customer_key,
       store_key + product_key + customer_key IS NULL AS rejected
FROM sales {_join_initial_load_keys("store_name", "store_key")} {_join_initial_load_keys("product_name", "product_key")}
{_join_initial_load_keys("customer_id", "customer_key")}
WHERE load_no > 1"""

SALES_FACTS = f"""{_TABLES}
SELECT rank() OVER (ORDER BY line_no) AS sale_id, transaction_id, date_key,
       dense_rank() OVER (ORDER BY store_name) AS store_key,
       dense_rank() OVER (ORDER BY product_name) AS product_key,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key,
       units_sold, unit_price AS unit_price_at_sale, amount::DECIMAL(14,2) AS total_sale_amount,
       0::DECIMAL(14,2) AS discount_amount, amount::DECIMAL(14,2) AS net_sale_amount
FROM sales"""

MERGED_SALES = f"""{_TABLES}, history AS (
    SELECT transaction_id, min(load_no) AS first_load, max(load_no) AS last_load,
           first(line_no ORDER BY load_no, export_date DESC, line_no DESC) AS inserted_line
    FROM valid GROUP BY transaction_id)
SELECT transaction_id, rank() OVER (ORDER BY first_load, inserted_line) AS sale_id, sale_date,
       store_name, product_name, customer_id, units_sold, unit_price AS unit_price_at_sale,
       amount::DECIMAL(14,2) AS total_sale_amount, first_load, last_load
FROM (SELECT DISTINCT ON (transaction_id) * FROM valid
      ORDER BY transaction_id, export_date DESC, line_no DESC)
JOIN history USING (transaction_id)"""

SALES_IN_DATE_KEY_RANGE = f"""{_TABLES}
SELECT transaction_id, date_key, units_sold, unit_price AS unit_price_at_sale,
       amount::DECIMAL(14,2) AS total_sale_amount
FROM sales WHERE date_key BETWEEN 20230101 AND 20230331"""

MONTHLY_CATEGORY_REVENUE = f"""{_TABLES}
SELECT year(sale_date)::SMALLINT AS year, monthname(sale_date) AS month_name,
       product_category AS category, sum(amount) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units_sold,
       ({exact_ratio("sum(amount)", "count(*)")})::DECIMAL(14,2) AS avg_transaction_value
FROM sales JOIN products USING (product_name) GROUP BY 1, 2, 3"""

TOP_STORES = f"""{_TABLES}
SELECT * FROM store_totals ORDER BY total_revenue DESC, store_name LIMIT 2"""

TOP_STORES_WITH_TIES = f"""{_TABLES}
SELECT * EXCLUDE (avg_basket_value, total_units_sold) FROM store_totals own
WHERE (SELECT count(*) FROM store_totals WHERE total_revenue > own.total_revenue) < 2"""


def _month_over_month_sql(partition_clause: str) -> str:
    return f"""{_TABLES}
SELECT year, month_name, revenue AS current_month_revenue, units AS current_month_units,
       before AS prev_month_revenue, revenue - before AS mom_change_amount,
       ({exact_ratio("(revenue - before) * 100", "before")})::DECIMAL(38,2) AS mom_change_pct
FROM (SELECT *, lag(revenue) OVER ({partition_clause} ORDER BY year, month_number) AS before
      FROM months)"""


MONTH_OVER_MONTH = _month_over_month_sql("")

MONTH_OVER_MONTH_BY_YEAR = _month_over_month_sql("PARTITION BY year")

TABLE_ROW_COUNTS = f"""{_TABLES}
UNPIVOT (SELECT count(DISTINCT sale_date) AS dim_date, count(DISTINCT store_name) AS dim_store,
                count(DISTINCT product_name) AS dim_product,
                count(DISTINCT customer_id) AS dim_customer, count(*) AS fact_sales FROM sales)
ON COLUMNS(*) INTO NAME tbl VALUE "rows"
"""

CATEGORY_REVENUE = f"""{_TABLES}
SELECT product_category AS category, sum(amount) AS gross_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM sales JOIN products USING (product_name) GROUP BY 1"""

MONTHLY_REVENUE = f"""{_TABLES}
SELECT year, month_name, month_number, revenue AS monthly_revenue FROM months"""

REGION_STORE_REVENUE = f"""{_TABLES}
SELECT region, store_name, city, total_revenue AS store_revenue FROM store_totals"""
