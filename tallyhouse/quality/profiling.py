"""Data profiling for newly loaded tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df, union_all
from tallyhouse.sources.exports import TableSource

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_BITS = 14

# Per-partition sketches are first merged into this many groups, so no task receives them all.
_MERGE_GROUPS = 256

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def profile_columns(source: TableSource, table_names: Iterable[str]) -> DataFrame:
    """Compute each column's row count, null count, max length and approximate distinct count.

    Each table is scanned once.
    """
    dfs = {name: source.read(name) for name in table_names}
    # List the columns separately, because an empty table produces no partial profiles.
    columns_df = create_literal_df(
        source.spark,
        (
            {"table_name": name, "column_name": c}
            for name in dfs
            for c in dfs[name].columns
        ),
        "table_name string, column_name string",
    )
    partial_dfs = (_partial_profiles(name, table) for name, table in dfs.items())
    merged_sketch = F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    return (
        union_all([columns_df, *partial_dfs])
        .groupBy("table_name", "column_name")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum("null_count")).alias("null_count"),
            F.max("max_length").alias("max_length"),
            F.hll_sketch_estimate(merged_sketch).alias("approx_distinct"),
        )
    )


def preview_rows(
    source: TableSource, table_names: Iterable[str], num_rows: int = 5
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows per table as JSON. ``row_id`` is the first column.

    Rows are fetched eagerly, which reads one file. A limit inside a plan would open every file.
    """
    previews = []
    for name in table_names:
        table = source.read(name)
        json_df = table.select(
            table.columns[0], F.to_json(F.struct("*"), _ROW_JSON_OPTIONS)
        )
        previews += [
            {
                "table_name": name,
                "row_no": row_no,
                "row_id": row_id,
                "row_json": row_json,
            }
            for row_no, (row_id, row_json) in enumerate(json_df.take(num_rows), start=1)
        ]
    schema = "table_name string, row_no bigint, row_id bigint, row_json string"
    return create_literal_df(source.spark, previews, schema)


def cell_statistics(table: DataFrame) -> DataFrame:
    """Return one row of load control totals: row count, null cells and total string length."""
    non_null_count_sql = " + ".join(f"count(`{name}`)" for name in table.columns)
    string_columns = [
        name for name, column_type in table.dtypes if column_type == "string"
    ]
    char_count_sql = "".join(
        f" + zeroifnull(sum(length(`{name}`)))" for name in string_columns
    )
    return table.selectExpr(
        "count(*) AS row_count",
        f"count(*) * {len(table.columns)} - ({non_null_count_sql}) AS null_cells",
        f"0L{char_count_sql} AS text_chars",
    )


def _partial_profiles(table_name: str, table: DataFrame) -> DataFrame:
    def build_column_stats(name: str, column_type: str) -> Column:
        max_length_sql = f"max(length(`{name}`))" if column_type == "string" else "NULL"
        hash_sql = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return F.expr(f"""struct(
                '{name}' AS column_name,
                count(*) AS row_count,
                count(*) - count(`{name}`) AS null_count,
                bigint({max_length_sql}) AS max_length,
                hll_sketch_agg({hash_sql}, {SKETCH_BITS}) AS sketch)""")

    return (
        table.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.array(*(build_column_stats(*column) for column in table.dtypes)).alias(
                "columns"
            )
        )
        .select(F.lit(table_name).alias("table_name"), F.inline("columns"))
    )
