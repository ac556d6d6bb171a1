"""Read large multiline CSV files in parallel, with multiple tasks per file.

A task that starts mid-file cannot tell whether it is inside a quoted field, so Spark reads each
multiline file in a single task. In RFC 4180, however, quotes come in pairs: the first and last
lines of a multiline record have an odd quote count, and all other lines have an even count.
Counting the odd-quote lines before each split is therefore enough to map every line to its record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.scratch import materialize


def read_in_splits(
    spark: SparkSession, path: str, schema: StructType, dialect: Mapping[str, object]
) -> DataFrame:
    """Read the CSV files at ``path``. An invalid header or value fails the read."""
    return _parse_records(
        _read_data_records(spark, path, schema.names), schema, dialect
    )


def infer_in_splits(
    spark: SparkSession, path: str, dialect: Mapping[str, object]
) -> DataFrame:
    """Like :func:`read_in_splits`, but infer the schema from all records."""
    columns = spark.read.options(**dialect).csv(path, multiLine=True).columns
    records_df = materialize(_read_data_records(spark, path, columns))
    reader = spark.read.options(**{**dialect, "header": False, "inferSchema": True})
    # Call the JVM CSV reader directly; PySpark's API would send the records through Python workers.
    java_dataset = getattr(records_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_schema = DataFrame(reader._jreader.csv(java_dataset), spark).schema
    types = chain((field.dataType for field in inferred_schema), repeat(StringType()))
    return _parse_records(
        records_df, StructType(list(map(StructField, columns, types))), dialect
    )


def _parse_records(
    df: DataFrame, schema: StructType, dialect: Mapping[str, object]
) -> DataFrame:
    options = {name: str(value) for name, value in dialect.items()} | {
        "mode": "FAILFAST"
    }
    return df.select(F.inline(F.array(F.from_csv("value", schema.toDDL(), options))))


def _read_data_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Return non-blank data records as ``value``, validating headers against ``columns``."""
    record = F.regexp_replace("text", r"\r\z", "")
    is_valid_header = F.lower(F.translate(record, '"', "")) == ",".join(columns).lower()
    error_message = F.concat(F.lit("unexpected header in "), "file")
    is_data = (
        F.when(~F.col("is_header"), F.trim(record) != "")
        .when(is_valid_header, False)
        .otherwise(F.raise_error(error_message))
    )
    return _records(spark, path).where(is_data).select(record.alias("value"))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Reassemble lines into CSV records with ``file``, ``text`` and ``is_header`` columns."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", "_metadata.file_block_length").alias(
            "split"
        ),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"),
    )
    odd_through_split = F.sum(F.sum("odd")).over(
        Window.partitionBy("file").orderBy("split")
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        (odd_through_split - F.sum("odd")).alias("odd_before")
    )
    split_window = Window.partitionBy("file", "split").orderBy("line")
    # Split boundaries could differ between the two scans if the cluster is resized between them.
    odd_before_split = F.coalesce(
        "odd_before", F.raise_error(f"the splits of {path} have changed")
    )
    running_odd_count = odd_before_split + F.sum("odd").over(split_window)
    is_multiline = (F.col("odd") == 1) | (running_odd_count % 2 == 1)
    is_first_split = F.col("split.file_block_start") == 0
    tagged_df = lines_df.join(splits_df, ["file", "split"], "left").withColumns(
        {
            "is_header": is_first_split & (F.row_number().over(split_window) == 1),
            "long_record": F.when(is_multiline, F.shiftright(running_odd_count + 1, 1)),
        }
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    multiline_df = (
        tagged_df.where("long_record IS NOT NULL")
        .groupBy("file", "long_record")
        .agg(
            F.array_join(ordered_lines, "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
        .drop("long_record")
    )
    return (
        tagged_df.where("long_record IS NULL")
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
