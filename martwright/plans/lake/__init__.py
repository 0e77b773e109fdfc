"""Data lake queries that run directly on raw customer, order and line item files."""
