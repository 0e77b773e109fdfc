"""Check every query expressible in SQL against DuckDB results on the same raw tables."""

import pytest

from martwright.plans.catalog import expected_sql as catalog_sql
from martwright.plans.catalog import queries as catalog
from martwright.plans.fraud import expected_sql as fraud_sql
from martwright.plans.fraud import queries as fraud
from martwright.plans.hospital import expected_sql as hospital_sql
from martwright.plans.hospital import queries as hospital
from martwright.plans.lake import expected_sql as lake_sql
from martwright.plans.lake import queries as lake
from martwright.plans.orders import expected_sql as orders_sql
from martwright.plans.orders import queries as orders
from martwright.plans.search import expected_sql as search_sql
from martwright.plans.search import queries as search
from martwright.plans.warehouse import expected_sql as warehouse_sql
from martwright.plans.warehouse import queries as warehouse
from tests.support import assert_matches_sql

EXPECTED = {
    orders.normalize_orders_3nf: orders_sql.NORMALIZED_ORDERS,
    orders.extract_product_categories: orders_sql.PRODUCTS_WITH_CATEGORIES,
    orders.apply_master_entries: orders_sql.MASTER_ENTRY_CHANGES,
    orders.purge_old_orders: orders_sql.PURGED_ORDERS_BY_CUSTOMER,
    orders.insert_orders_checked: orders_sql.INSERT_OUTCOMES,
    orders.check_entity_rules: orders_sql.ENTITY_RULE_VIOLATIONS,
    orders.city_customer_totals: orders_sql.CITY_CUSTOMER_TOTALS,
    orders.top_products_by_quantity: orders_sql.TOP_PRODUCTS_BY_QUANTITY,
    orders.rep_unique_customers: orders_sql.REP_UNIQUE_CUSTOMERS,
    orders.high_value_orders: orders_sql.HIGH_VALUE_ORDERS,
    orders.never_ordered_products: orders_sql.NEVER_ORDERED_PRODUCTS,
    orders.canonical_entity_values: orders_sql.CANONICAL_VALUES,
    orders.update_anomaly_variants: orders_sql.CONFLICTING_VALUES,
    orders.update_anomaly_rows: orders_sql.NON_CANONICAL_CELLS,
    orders.delete_anomaly_report: orders_sql.ENTITIES_LOST_BY_PURGE,
    orders.insert_anomaly_report: orders_sql.ENTITIES_WITHOUT_ORDER_ROWS,
    orders.discover_dependencies: orders_sql.COLUMN_DEPENDENCIES,
    orders.check_row_rules: orders_sql.ROW_RULE_VIOLATIONS,
    orders.check_unique_keys: orders_sql.KEY_COLLISIONS,
    warehouse.profile_transactions: warehouse_sql.TRANSACTION_PROFILE,
    warehouse.store_city_conflicts: warehouse_sql.STORE_CITY_CONFLICTS,
    warehouse.clean_transactions: warehouse_sql.CLEANED_TRANSACTIONS,
    warehouse.quarantine_transactions: warehouse_sql.REJECTED_TRANSACTIONS,
    warehouse.build_dim_date: warehouse_sql.DATE_DIMENSION,
    warehouse.build_dim_store: warehouse_sql.STORE_DIMENSION,
    warehouse.build_dim_product: warehouse_sql.PRODUCT_DIMENSION,
    warehouse.build_dim_customer: warehouse_sql.CUSTOMER_DIMENSION,
    warehouse.extend_customer_keys: warehouse_sql.CUSTOMER_KEYS_BY_LOAD,
    warehouse.lookup_surrogate_keys: warehouse_sql.RESOLVED_LATER_SALES,
    warehouse.warehouse_load: warehouse_sql.SALES_FACTS,
    warehouse.warehouse_merge_upsert: warehouse_sql.MERGED_SALES,
    warehouse.sales_in_date_key_range: warehouse_sql.SALES_IN_DATE_KEY_RANGE,
    warehouse.monthly_category_revenue: warehouse_sql.MONTHLY_CATEGORY_REVENUE,
    warehouse.top_stores: warehouse_sql.TOP_STORES,
    warehouse.top_stores_with_ties: warehouse_sql.TOP_STORES_WITH_TIES,
    warehouse.month_over_month: warehouse_sql.MONTH_OVER_MONTH,
    warehouse.month_over_month_by_year: warehouse_sql.MONTH_OVER_MONTH_BY_YEAR,
    warehouse.table_row_counts: warehouse_sql.TABLE_ROW_COUNTS,
    warehouse.category_revenue: warehouse_sql.CATEGORY_REVENUE,
    warehouse.monthly_revenue: warehouse_sql.MONTHLY_REVENUE,
    warehouse.region_store_revenue: warehouse_sql.REGION_STORE_REVENUE,
    catalog.catalog_load_and_update: catalog_sql.LOADED_COLLECTION,
    catalog.catalog_insert_ordered: catalog_sql.BATCH_OUTCOMES,
    catalog.catalog_above_price: catalog_sql.PRODUCTS_ABOVE_PRICE,
    catalog.catalog_expiring_before: catalog_sql.EXPIRING_PRODUCTS,
    catalog.catalog_layout_by_category: catalog_sql.CATEGORY_SUMMARY,
    catalog.catalog_layout_by_category_price: catalog_sql.PRICE_LISTING,
    catalog.catalog_price_range: catalog_sql.PRODUCTS_IN_PRICE_RANGE,
    catalog.catalog_effective_price: catalog_sql.STALE_PRICES,
    catalog.catalog_evolve_schema: catalog_sql.EVOLVED_FIELDS,
    catalog.catalog_field_profile: catalog_sql.FIELD_PROFILE,
    catalog.catalog_certifications: catalog_sql.CERTIFICATIONS,
    catalog.catalog_variant_stock: catalog_sql.VARIANT_STOCK,
    fraud.find_fraud_rings: fraud_sql.RINGS_WITH_FRAUD,
    lake.lake_customer_order_counts: lake_sql.CUSTOMER_ORDER_COUNTS,
    lake.lake_top_customers: lake_sql.TOP_CUSTOMERS,
    lake.lake_top_customers_with_ties: lake_sql.TOP_CUSTOMERS_WITH_TIES,
    lake.lake_city_products: lake_sql.CITY_PRODUCTS,
    lake.lake_reconcile_order_totals: lake_sql.UNRECONCILED_ORDERS,
    lake.check_foreign_keys: lake_sql.ORPHANED_KEYS,
    search.cosine_similarity_matrix: search_sql.QUESTION_COSINES,
    search.similar_sentence_pairs: search_sql.SIMILAR_PAIRS,
    search.within_topic_similarity: search_sql.SIMILARITY_WITHIN_TOPICS,
    search.cross_topic_similarity: search_sql.SIMILARITY_ACROSS_TOPICS,
    search.semantic_top_k: search_sql.BEST_SENTENCES,
    search.similarity_ranking: search_sql.CORPUS_RANKING,
    search.chunk_notes: search_sql.NOTE_PASSAGES,
    search.keyword_search: search_sql.KEYWORD_MATCHES,
    search.keyword_search_misses: search_sql.KEYWORD_MISSES,
    hospital.vitals_time_range: hospital_sql.READINGS_IN_RANGE,
    hospital.downsample_vitals: hospital_sql.HOURLY_VITALS,
    hospital.nightly_summary_extract: hospital_sql.DAILY_SUMMARY,
    hospital.monthly_ward_report: hospital_sql.MONTHLY_WARD_REPORT,
    hospital.feature_drift_psi: hospital_sql.WEEKLY_FEATURE_DRIFT,
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), EXPECTED[query], tables)
