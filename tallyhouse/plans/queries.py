"""Entry points that build one layer from a folder of raw exports and return validation results.

Tables are overwritten in the warehouse under ``root``, or written to a new scratch folder. All
findings from a build are logged and saved to the warehouse's ``findings`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import present
from tallyhouse.plans.bronze import BRONZE_EXPECTATIONS, load_bronze, stage_files
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.silver import build_silver, store_star
from tallyhouse.plans.warehouse import Run, Warehouse
from tallyhouse.quality.findings import Findings
from tallyhouse.quality.row_counts import check_row_counts
from tallyhouse.sources.exports import Exports


def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the nine raw tables are readable and have enough rows to start a refresh."""
    counts = check_row_counts(Exports(spark, source_dir), BRONZE_EXPECTATIONS)
    return present(counts.select("table_name", "row_count", "expected_rows", "status"))


def bronze_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the raw tables as CSV files, load them, and return each table's control totals."""
    warehouse, run = Warehouse(spark, root), Run()
    stage_files(Exports(spark, source_dir), warehouse.files, run)
    return _get_table_checks(
        warehouse, run, load_bronze(warehouse.files, warehouse.bronze, run)
    )


def silver_build(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the star schema and return each table's row count and key range."""
    warehouse, run = Warehouse(spark, root), Run()
    return _get_table_checks(
        warehouse, run, build_silver(Exports(spark, source_dir), warehouse.silver, run)
    )


def gold_build(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the star schema, build the marts from it, and return their row counts and totals."""
    warehouse, run = Warehouse(spark, root), Run()
    store_star(Exports(spark, source_dir), warehouse.silver, run)
    return _get_table_checks(
        warehouse, run, build_gold(warehouse.silver, warehouse.gold, run)
    )


def _get_table_checks(warehouse: Warehouse, run: Run, findings: Findings) -> DataFrame:
    warehouse.keep_findings(run, findings)
    return findings.checks["tables"]
