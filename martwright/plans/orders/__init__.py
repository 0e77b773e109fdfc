"""Order database: normalization of a flat order file to 3NF, table maintenance and reports."""
