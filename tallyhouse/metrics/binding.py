"""Validate the stored Silver and Gold tables and register them as temporary views for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.marts.schemas import MART_TABLES, mart_schema
from tallyhouse.operators.key_matching import ForeignKeyCheck, count_key_matches
from tallyhouse.settings import RunSettings
from tallyhouse.sources.store import Store
from tallyhouse.star.schemas import (
    RELATIONSHIPS,
    STAR_TABLES,
    star_schema,
    surrogate_key,
)


class BindingError(ValueError):
    """A stored table does not conform to the semantic model."""


def register_star_views(silver_store: Store) -> DataFrame:
    """Register the star schema tables as views and report their referential integrity.

    Returns one row per relationship, with counts of matched rows, unmatched rows (which map to the
    null member) and unreferenced dimension members.

    Raises:
        BindingError: If a table does not match its declared schema, or a dimension has duplicate
            keys, which would fan out sales rows. No views are registered in either case.
    """
    tables = _read_validated_tables(
        silver_store, {name: star_schema(name) for name in STAR_TABLES}
    )
    fk_checks = [
        ForeignKeyCheck(
            rows=tables[relationship.from_table].select(relationship.from_column),
            members=tables[relationship.to_table].select(
                surrogate_key(relationship.to_table)
            ),
            labels={
                "from_table": relationship.from_table,
                "from_column": relationship.from_column,
                "to_table": relationship.to_table,
                "is_active": relationship.is_active,
            },
        )
        for relationship in RELATIONSHIPS
    ]
    label_schema = (
        "from_table string, from_column string, to_table string, is_active boolean"
    )
    match_counts_df = count_key_matches(fk_checks, label_schema)
    match_counts = [row.asDict() for row in match_counts_df.collect()]
    duplicate_key_tables = sorted(
        {row["to_table"] for row in match_counts if row["repeated_members"]}
    )
    if duplicate_key_tables:
        raise BindingError(f"keys are not unique in {', '.join(duplicate_key_tables)}")
    _register_temp_views(tables)
    unmatched_count = (F.col("row_count") - F.col("matched_rows")).alias("blank_rows")
    return create_literal_df(
        silver_store.spark, match_counts, match_counts_df.schema
    ).select(*fk_checks[0].labels, "matched_rows", unmatched_count, "unused_members")


def register_mart_views(
    gold_store: Store, settings: RunSettings | None = None
) -> dict[str, DataFrame]:
    """Register the marts as views, and return them keyed by name.

    Raises:
        BindingError: If a mart does not match its declared schema for the report years.
    """
    years = tuple((settings or RunSettings()).report_years)
    marts = _read_validated_tables(
        gold_store, {name: mart_schema(name, years) for name in MART_TABLES}
    )
    _register_temp_views(marts)
    return marts


def _read_validated_tables(
    store: Store, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    tables = {name: store.read(name) for name in schemas}
    for name, schema in schemas.items():
        expected = {(field.name, field.dataType.simpleString()) for field in schema}
        actual = set(tables[name].dtypes)
        if actual != expected:
            raise BindingError(
                f"{name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
            )
    return tables


def _register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
