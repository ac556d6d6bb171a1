"""Bronze: the raw tables, loaded from CSV files without any cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import functions as F

from tallyhouse.plans.warehouse import Run
from tallyhouse.quality.findings import Findings
from tallyhouse.quality.profiling import cell_statistics
from tallyhouse.quality.row_counts import Expectation, check_row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import TOPIC_FOLDERS, CsvFiles
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.store import Store

# Minimum row counts for a complete source extract, in load order.
BRONZE_EXPECTATIONS = {
    "raw_product_categories": Expectation(10),
    "raw_products": Expectation(500),
    "raw_territories": Expectation(13),
    "raw_employees": Expectation(28),
    "raw_currencies": Expectation(10),
    "raw_customers": Expectation(500),
    "raw_exchange_rates": Expectation(9864),
    "raw_sales_orders": Expectation(50000),
    "raw_sales_order_lines": Expectation(),
}


def stage_files(exports: TableSource, files: CsvFiles, run: Run) -> None:
    """Write the raw tables that ``run`` has not staged yet into their topic folders as CSV."""
    pending_tables = run.unfinished(files, TOPIC_FOLDERS)
    jobs = [
        partial(files.stage, name, exports.read(name), run.labels)
        for name in pending_tables
    ]
    run_concurrently(files.spark, jobs)


def load_bronze(
    files: TableSource,
    bronze: Store,
    run: Run | None = None,
    expectations: Mapping[str, Expectation] = BRONZE_EXPECTATIONS,
) -> Findings:
    """Overwrite the nine raw tables in load order, then profile the stored data.

    The ``tables`` finding reports each table's row, null cell and character counts, and its status.
    """
    run = run or Run()
    for name in run.unfinished(bronze, TOPIC_FOLDERS):
        bronze.replace(name, files.read(name), labels=run.labels)

    folders = F.map_from_arrays(
        F.lit(list(TOPIC_FOLDERS)), F.lit(list(TOPIC_FOLDERS.values()))
    )
    table_checks = check_row_counts(bronze, expectations, cell_statistics).select(
        "table_name",
        F.col("position").alias("load_order"),
        folders[F.col("table_name")].alias("folder"),
        "row_count",
        "null_cells",
        "text_chars",
        "expected_rows",
        "status",
    )
    findings = Findings("bronze")
    findings.add(tables=table_checks)
    return findings
