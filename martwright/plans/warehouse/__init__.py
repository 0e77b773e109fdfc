"""Sales warehouse: clean raw point-of-sale exports into a star schema and build reports."""
