"""Schema inference from all staged CSV lines of each table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    TimestampNTZType,
)

from tallyhouse.functions.csv_text import (
    unquote_field,
    matches,
    parse_value,
    split_record,
)

# Ordered narrowest first. A column that matches none of these falls back to string.
_CANDIDATE_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def infer_schemas(staged_lines: DataFrame) -> DataFrame:
    """Return the narrowest compatible type and the empty value count for each table column.

    A table's header comes from its first file. Lines that are empty, have malformed quoting or
    differ from the header in field count are ignored. There is no sampling: each value maps to a
    bitmask of compatible types, and each task intersects its masks before the shuffle.
    """
    records = staged_lines.where(F.col("line_text") != "")
    fields = split_record(F.col("line_text"))
    header_columns = (
        records.where((F.col("line_no") == 1) & fields.isNotNull())
        .groupBy("table_name")
        .agg(F.min_by(fields, "file_path").alias("fields"))
        .transform(_explode_fields)
        .withColumnRenamed("text", "column_name")
    )
    join_keys = ["table_name", "width", "position"]
    column_stats = (
        _explode_fields(
            records.where(F.col("line_no") > 1).withColumn("fields", fields)
        )
        .groupBy(*join_keys)
        .agg(
            F.bit_and(_compatible_type_mask(F.col("text"))).alias("fits"),
            F.count_if(F.isnull("text")).alias("empty_values"),
        )
    )
    type_candidates = [
        F.when(F.col("fits").bitwiseAND(_bits(name)) != 0, name)
        for name in _CANDIDATE_TYPES
    ]
    return header_columns.join(column_stats, join_keys, "left").select(
        "table_name",
        "position",
        F.coalesce("column_name", F.lit("")).alias("column_name"),
        F.coalesce(*type_candidates, F.lit("string")).alias("inferred_type"),
        F.zeroifnull("empty_values").alias("empty_values"),
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    with_width = records.select(
        "table_name", "fields", F.array_size("fields").alias("width")
    )
    return with_width.select(
        "table_name", "width", F.posexplode_outer("fields")
    ).select(
        "table_name",
        "width",
        (F.col("pos") + 1).alias("position"),
        unquote_field(F.col("col")).alias("text"),
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that can represent ``text``, or null for an empty field."""

    def can_parse_as(data_type: DataType) -> Column:
        return parse_value(text, data_type).isNotNull()

    # A failed cast throws internally, so range-check large IDs instead of casting them to int.
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1), _bits("int", "bigint", "double")
        )
        .when(bigint_value.isNotNull(), _bits("bigint", "double"))
        .otherwise(_bits("double"))
    )
    return (
        F.when(matches(text, "[-+]?[0-9]++"), integer_mask)
        .when(can_parse_as(DoubleType()), _bits("double"))
        .when(can_parse_as(DateType()), _bits("date", "timestamp"))
        .when(can_parse_as(TimestampNTZType()), _bits("timestamp"))
        .when(can_parse_as(BooleanType()), _bits("boolean"))
        .when(text.isNotNull(), 0)
    )


def _bits(*type_names: str) -> int:
    return sum(1 << _CANDIDATE_TYPES.index(name) for name in type_names)
