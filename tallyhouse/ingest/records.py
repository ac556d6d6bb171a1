"""Ingestion of staged CSV lines against a declared schema, quarantining malformed records.

Lines are parsed independently, so a malformed line never affects another, no shuffle is needed,
and one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_text import unquote_field, parse_value, split_record
from tallyhouse.functions.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import raw_schema
from tallyhouse.sources.store import Store

_LINEAGE_COLUMNS = ("file_path", "line_no")


@dataclass(frozen=True)
class IngestResult:
    """A table's staged lines and its persisted accepted and rejected records."""

    lines: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    def outcomes(self) -> DataFrame:
        """Return every record with its lineage and either its ``reject_reason`` or typed values."""
        return union_all([self.rejected.drop("line_text"), self.accepted])

    def control_totals(self, *amount_columns: str) -> DataFrame:
        """Count accepted, rejected and blank lines per file, and sum the accepted amounts."""
        skipped_lines = self.lines.where(
            (F.col("line_no") <= 1) | (F.col("line_text") == "")
        )
        lines = union_all(
            [
                self.accepted.select(
                    "file_path", F.lit(True).alias("is_accepted"), *amount_columns
                ),
                self.rejected.select("file_path", "reject_reason"),
                skipped_lines.select(
                    "file_path", (F.col("line_no") > 1).alias("is_blank")
                ),
            ]
        )
        return lines.groupBy("file_path").agg(
            F.count_if("is_accepted").alias("accepted_rows"),
            F.count("reject_reason").alias("rejected_rows"),
            F.count_if("is_blank").alias("blank_lines"),
            *(F.sum(name).alias(f"total_{name}") for name in amount_columns),
        )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text``, adding ``reject_reason`` and the columns of ``schema``.

    The reason is ``shape`` for malformed quoting or a wrong field count, ``type`` for a field
    that cannot be parsed as its column's type, and null for a valid record.
    """
    # Spark would inline a plain expression into every dependent filter, splitting the line once
    # per field. Wrapping it in a generator (explode) ensures it is evaluated only once.
    with_fields = records.withColumn(
        "_fields", F.explode(F.array(split_record(F.col("line_text"))))
    )
    text_columns = {
        f"_text_{i}": unquote_field(F.get("_fields", i)) for i in range(len(schema))
    }
    typed_columns = {
        f.name: parse_value(F.col(text_column), f.dataType)
        for f, text_column in zip(schema, text_columns)
    }
    type_mismatches = [
        f"({text_column} IS NOT NULL AND `{name}` IS NULL)"
        for name, text_column in zip(typed_columns, text_columns)
    ]
    is_well_formed = F.array_size("_fields").eqNullSafe(len(schema))
    reject_reason = F.when(~is_well_formed, "shape").when(
        F.expr(" OR ".join(type_mismatches)), "type"
    )
    parsed = with_fields.withColumns(text_columns).withColumns(typed_columns)
    return parsed.select(
        *records.columns, reject_reason.alias("reject_reason"), *typed_columns
    )


def ingest_table(
    staged_lines: DataFrame, table_name: str, bronze: Store
) -> IngestResult:
    """Overwrite the table with its valid records and ``<table_name>_rejected`` with the rest.

    Headers and empty lines are skipped, duplicates are kept, and every row retains its lineage.
    """
    lines = staged_lines.where(F.col("table_name") == table_name).select(
        *_LINEAGE_COLUMNS, "line_text"
    )
    schema = raw_schema(table_name)
    parsed = parse_records(
        lines.where((F.col("line_no") > 1) & (F.col("line_text") != "")), schema
    )
    is_valid = F.col("reject_reason").isNull()
    tables = {
        table_name: parsed.where(is_valid).select(*schema.names, *_LINEAGE_COLUMNS),
        f"{table_name}_rejected": parsed.where(~is_valid).select(
            *lines.columns, "reject_reason"
        ),
    }
    run_concurrently(
        bronze.spark, [partial(bronze.replace, *item) for item in tables.items()]
    )
    return IngestResult(lines, *map(bronze.read, tables))
