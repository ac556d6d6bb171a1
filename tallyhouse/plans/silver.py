"""Silver layer: build the star schema from the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.plans.bronze import BRONZE_EXPECTATIONS
from tallyhouse.plans.warehouse import Run
from tallyhouse.quality import star_checks
from tallyhouse.quality.findings import Findings
from tallyhouse.quality.row_counts import Expectation, check_row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import TableSource, TypedTableSource
from tallyhouse.sources.scratch import temporary_intermediates
from tallyhouse.sources.store import Store
from tallyhouse.star.derived import DerivedStar
from tallyhouse.star.schemas import FACT, STAR_TABLES
from tallyhouse.star.segments import THRESHOLD_PERCENTS
from tallyhouse.star.stored import StoredStar

# Minimum expected row counts for a complete star schema, in write order.
SILVER_EXPECTATIONS = {
    "dim_date": Expectation(1461),
    "dim_territory": Expectation(13),
    "dim_currency": Expectation(10),
    "dim_product_category": Expectation(10),
    "dim_product": Expectation(500),
    "dim_employee": Expectation(28),
    "dim_customer": Expectation(500),
    "fact_sales": Expectation(),
}

_CUSTOMERS = "dim_customer"


@temporary_intermediates()
def store_star(raw: TableSource, silver: Store, run: Run | None = None) -> None:
    """Overwrite the seven dimensions, then the fact table, which looks up their stored keys.

    Customer segmentation runs concurrently with the writes that precede ``dim_customer``. The
    segment thresholds are saved as labels on that table.
    """
    run = run or Run()
    stored = StoredStar(silver)
    derived = DerivedStar(TypedTableSource(raw), run.settings, keys_from=stored)
    pending_tables = run.unfinished(silver, STAR_TABLES)

    def write_tables(*names: str, **labels: str) -> None:
        for name in names:
            if name in pending_tables:
                stored.replace(name, derived, run.labels | labels)

    def compute_threshold_labels() -> dict[str, str]:
        thresholds = (
            derived.segmentation.thresholds if _CUSTOMERS in pending_tables else {}
        )
        return {
            name: str(amount)
            for name, amount in thresholds.items()
            if amount is not None
        }

    preceding_dims = STAR_TABLES[: STAR_TABLES.index(_CUSTOMERS)]
    _, threshold_labels = run_concurrently(
        silver.spark, [lambda: write_tables(*preceding_dims), compute_threshold_labels]
    )
    write_tables(_CUSTOMERS, **threshold_labels)
    write_tables(FACT)


@temporary_intermediates()
def build_silver(
    raw: TableSource,
    silver: Store,
    run: Run | None = None,
    expectations: Mapping[str, Expectation] = SILVER_EXPECTATIONS,
) -> Findings:
    """Check that all raw tables are readable, then write and validate the star schema.

    The ``tables`` check reports the row count, key range and status of each stored table.
    """
    findings = Findings("silver")
    findings.add(sources=check_row_counts(raw, BRONZE_EXPECTATIONS))
    store_star(raw, silver, run)

    star = StoredStar(silver)
    key_stats_df = check_row_counts(silver, expectations, star_checks.key_statistics)
    key_stats_rows, margins_df = run_concurrently(
        silver.spark,
        [key_stats_df.collect, partial(star_checks.margin_distribution, star)],
    )
    stats_df = create_literal_df(
        silver.spark, (row.asDict() for row in key_stats_rows), key_stats_df.schema
    )
    table_summary_df = stats_df.selectExpr(
        "table_name",
        "position AS write_order",
        "row_count",
        "distinct_keys",
        "min_key",
        "max_key",
        "expected_rows",
        "status",
    )
    findings.add(
        tables=table_summary_df,
        segment_thresholds=_segment_thresholds(silver),
        segment_sizes=star_checks.segment_sizes(star),
        null_foreign_keys=star_checks.null_foreign_keys_from_stats(
            stats_df.where(f"table_name = '{FACT}'")
        ),
        margin_distribution=margins_df,
    )
    return findings


def _segment_thresholds(silver: Store) -> DataFrame:
    labels = silver.labels(_CUSTOMERS)
    thresholds = {
        name: float(labels[name]) for name in THRESHOLD_PERCENTS if name in labels
    }
    schema = ", ".join(f"{name} double" for name in THRESHOLD_PERCENTS)
    return create_literal_df(silver.spark, [thresholds], schema)
