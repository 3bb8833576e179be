"""Data quality checks for marketplace tables: nulls, duplicate keys, out-of-range values and referential integrity."""
