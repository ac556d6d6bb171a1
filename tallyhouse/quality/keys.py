"""Uniqueness and referential integrity checks on raw tables, ahead of the star schema build."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.key_matching import ForeignKeyCheck, count_key_matches
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.schemas import raw_schema
from tallyhouse.sources.scratch import materialize

# Check name -> (table, columns that should uniquely identify a row).
NATURAL_KEYS = {
    "line_id": ("raw_sales_order_lines", ("line_id",)),
    "order_line": ("raw_sales_order_lines", ("order_id", "line_number")),
    "order_number": ("raw_sales_orders", ("order_number",)),
    "rate": ("raw_exchange_rates", ("rate_date", "to_currency")),
    "product_code": ("raw_products", ("product_code",)),
}

# (child table, foreign key column, parent table). Each key references the parent's first column.
FOREIGN_KEYS = (
    ("raw_sales_order_lines", "order_id", "raw_sales_orders"),
    ("raw_sales_order_lines", "product_id", "raw_products"),
    ("raw_sales_orders", "customer_id", "raw_customers"),
    ("raw_sales_orders", "employee_id", "raw_employees"),
    ("raw_sales_orders", "territory_id", "raw_territories"),
    ("raw_sales_orders", "currency_code", "raw_currencies"),
    ("raw_customers", "territory_id", "raw_territories"),
    ("raw_customers", "currency_code", "raw_currencies"),
    ("raw_employees", "territory_id", "raw_territories"),
    ("raw_products", "category_id", "raw_product_categories"),
    ("raw_exchange_rates", "to_currency", "raw_currencies"),
)


def find_duplicate_keys(raw: TableSource) -> DataFrame:
    """Return every duplicated natural key. ``distinct_rows`` is 1 for exact duplicates."""
    jobs = [
        partial(_find_table_duplicates, raw.read(table), key)
        for table, key in NATURAL_KEYS.values()
    ]
    return union_all(
        duplicates_df.select(F.lit(check_name).alias("check_name"), "*")
        for check_name, duplicates_df in zip(
            NATURAL_KEYS, run_concurrently(raw.spark, jobs)
        )
    )


def count_orphan_keys(raw: TableSource) -> DataFrame:
    """Count the rows with a null or orphaned value for each foreign key."""
    fk_checks = [
        ForeignKeyCheck(
            rows=raw.read(table).select(column),
            members=raw.read(parent_table).select(raw_schema(parent_table).names[0]),
            labels={
                "from_table": table,
                "from_column": column,
                "to_table": parent_table,
            },
        )
        for table, column, parent_table in FOREIGN_KEYS
    ]
    return count_key_matches(
        fk_checks, "from_table string, from_column string, to_table string"
    ).select(
        *fk_checks[0].labels, "row_count", "null_rows", "orphan_rows", "orphan_values"
    )


def _find_table_duplicates(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate keys from the key columns alone, then compare full rows for those keys."""
    non_null_df = table.dropna(subset=key)
    duplicate_keys_df = (
        non_null_df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )
    return (
        non_null_df.join(materialize(duplicate_keys_df), list(key))
        .distinct()
        .groupBy(F.concat_ws("|", *key).alias("key_value"), "row_count")
        .agg(F.count("*").alias("distinct_rows"))
    )
