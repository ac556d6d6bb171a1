"""Helpers for creating, casting and unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, StructType

AUDIT_COLUMNS = ("dw_created_at", "dw_updated_at", "refreshed_at")
_OUTPUT_TYPES = {DecimalType: "double", IntegerType: "bigint"}


def conform_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` (default: all in ``schema``) and cast each to its declared type."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return _select_and_cast(
        df, {name: column_types.get(name) for name in columns or column_types}
    )


def present(df: DataFrame) -> DataFrame:
    """Drop audit columns and cast decimals to double and integers to bigint for reporting."""
    fields = [field for field in df.schema if field.name not in AUDIT_COLUMNS]
    return _select_and_cast(
        df, {f.name: _OUTPUT_TYPES.get(type(f.dataType)) for f in fields}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as settings or check results, as a literal in the query plan.

    Unlike ``createDataFrame``, this starts no Python worker, and the planner knows it is small.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_array = F.from_json(F.lit(json.dumps(list(rows))), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def _select_and_cast(
    df: DataFrame, column_types: Mapping[str, str | None]
) -> DataFrame:
    exprs = (
        f"CAST(`{c}` AS {t}) AS `{c}`" if t else f"`{c}`"
        for c, t in column_types.items()
    )
    return df.selectExpr(*exprs)
