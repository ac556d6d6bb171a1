"""Entry points for ingesting the ``staged_csv_lines`` export, which has one row per CSV line.

Tables are overwritten under ``root``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import present
from tallyhouse.ingest.inference import infer_schemas
from tallyhouse.ingest.records import IngestResult, ingest_table
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import TableStore


def csv_ingest_orders(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest staged orders and return each record's typed values or reject reason."""
    return _ingest(spark, source_dir, root, "raw_sales_orders").outcomes()


def csv_ingest_customers(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest staged customers and return each record's typed values or reject reason."""
    return _ingest(spark, source_dir, root, "raw_customers").outcomes()


def csv_ingest_order_lines(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest staged order lines and return line counts and exact control totals per file."""
    result = _ingest(spark, source_dir, root, "raw_sales_order_lines")
    return present(result.control_totals("quantity", "extended_price"))


def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column names and types of each staged table from all of its files."""
    return present(infer_schemas(Exports(spark, source_dir).read("staged_csv_lines")))


def _ingest(
    spark: SparkSession, source_dir: str, root: str | None, table_name: str
) -> IngestResult:
    staged_lines = Exports(spark, source_dir).read("staged_csv_lines")
    return ingest_table(staged_lines, table_name, TableStore(spark, root))
