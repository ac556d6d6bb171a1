"""Data-quality checks on the raw tables, the star schema and the marts."""
