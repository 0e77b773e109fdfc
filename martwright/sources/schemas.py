"""Declared schemas of the raw inputs, by table name."""

_ENTITY_COLUMNS = """
    customer_id string, customer_name string, customer_email string, customer_city string,
    product_id string, product_name string, category string, unit_price decimal(10,2)"""

_REP_COLUMNS = """
    sales_rep_id string, sales_rep_name string, sales_rep_email string, office_address string"""

SCHEMAS = {
    "orders_flat": f"""
        line_no bigint, order_id string, {_ENTITY_COLUMNS}, quantity int, order_date date,
        {_REP_COLUMNS}""",
    "master_entries": f"entry_no bigint, {_ENTITY_COLUMNS}, {_REP_COLUMNS}",
    "retail_transactions": """
        line_no bigint, transaction_id string, date_text string, store_name string,
        store_city string, product_name string, category string, units_sold int,
        unit_price decimal(12,2), customer_id string, export_date date""",
    "city_regions": "city string, state string, region string",
    "catalog_feed": "seq bigint, batch_id bigint, doc string",
    "lake_customers": """
        customer_id string, name string, city string, signup_date date, email string""",
    "lake_orders": """
        order_id string, customer_id string, order_date string, status string,
        total_amount bigint, num_items bigint""",
    "lake_line_items": """
        line_item_id string, order_id string, product_id string, product_name string,
        category string, quantity int, unit_price decimal(12,2), total_price decimal(14,2)""",
    "topic_sentences": "sentence_id bigint, text string, topic string, embedding array<float>",
    "search_questions": "question_id bigint, text string, topic string, embedding array<float>",
    "admissions": """
        admission_id bigint, patient_id bigint, patient_name string, ward string,
        diagnosis_group string, admitted_at timestamp, discharged_at timestamp, age int,
        prior_admissions int, medication_count int, creatinine double, total_cost decimal(12,2),
        readmitted_30d boolean, note_finalised_at timestamp, note string""",
    "icu_vitals": """
        reading_id bigint, admission_id bigint, metric string, reading double,
        measured_at timestamp, received_at timestamp""",
    "customer_identifiers": "link_id bigint, customer_id string, kind string, identifier_id bigint",
    "fraud_reviews": "review_id bigint, transaction_id string, reviewed_on date, is_fraud boolean",
}
