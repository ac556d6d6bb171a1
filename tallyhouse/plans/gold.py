"""Gold: the six marts, built from the stored star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_stored
from tallyhouse.marts.sales_marts import SalesMarts
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.marts.totals import SalesTotals
from tallyhouse.plans.silver import SILVER_EXPECTATIONS
from tallyhouse.plans.warehouse import Run
from tallyhouse.quality.findings import Findings
from tallyhouse.quality.row_counts import Expectation, check_row_counts
from tallyhouse.quality.star_checks import month_coverage
from tallyhouse.session import run_concurrently
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import temporary_intermediates
from tallyhouse.sources.store import Store
from tallyhouse.star.stored import StoredStar

_PRODUCT_MARTS = {"gold_sales_by_product", "gold_product_category_performance"}
_CONTROL_TOTALS = ("total_revenue_usd", "total_gross_profit_usd")


def gold_expectations(settings: RunSettings) -> dict[str, Expectation]:
    """Return each mart's expected row count for the report years."""
    return {
        "gold_sales_by_customer": Expectation(500),
        "gold_sales_by_product": Expectation(500),
        "gold_sales_by_territory": Expectation(13),
        "gold_sales_by_month": Expectation(12 * len(settings.report_years), exact=True),
        "gold_product_category_performance": Expectation(10, exact=True),
        "gold_international_vs_domestic": Expectation(2, exact=True),
    }


def overwrite_marts(
    marts: SalesMarts, gold: Store, run: Run, names: Iterable[str]
) -> None:
    """Overwrite the named marts concurrently."""

    def write_mart(name: str) -> None:
        gold.replace(name, marts.table(name), labels=run.labels)

    run_concurrently(gold.spark, [partial(write_mart, name) for name in names])


@temporary_intermediates()
def store_marts(silver: Store, gold: Store, run: Run) -> None:
    """Overwrite the marts. Two share product-level totals; the other four share order-level totals."""
    star = StoredStar(silver)
    totals = SalesTotals(star, run.settings)
    marts = SalesMarts(star, run.settings, totals)
    pending_marts = set(run.unfinished(gold, MART_TABLES))

    def write_mart_group(names: set[str], share_totals: Callable[[], None]) -> None:
        if len(names) > 1:
            share_totals()
        overwrite_marts(marts, gold, run, names)

    product_job = partial(
        write_mart_group, pending_marts & _PRODUCT_MARTS, totals.share_product_totals
    )
    order_job = partial(
        write_mart_group, pending_marts - _PRODUCT_MARTS, totals.share_order_totals
    )
    run_concurrently(gold.spark, [product_job, order_job])


def build_gold(
    silver: Store,
    gold: Store,
    run: Run | None = None,
    expectations: Mapping[str, Expectation] | None = None,
) -> Findings:
    """Check that the star schema is readable, then write and validate the marts.

    The ``tables`` finding reports each mart's row count, status, revenue and profit. The revenue
    and profit totals are the same for all six marts.
    """
    run = run or Run()
    expectations = expectations or gold_expectations(run.settings)
    findings = Findings("gold")
    findings.add(sources=check_row_counts(silver, SILVER_EXPECTATIONS))
    store_marts(silver, gold, run)

    table_checks = check_row_counts(gold, expectations, _control_totals).select(
        "table_name",
        "count_rule",
        "expected_rows",
        "row_count",
        "status",
        *_CONTROL_TOTALS,
    )
    coverage = month_coverage(gold.read("gold_sales_by_month"), run.settings)
    findings.add(tables=table_checks, month_coverage=coverage)
    return findings


def _control_totals(mart: DataFrame) -> DataFrame:
    totals = (sum_stored(F.col(column)).alias(column) for column in _CONTROL_TOTALS)
    return mart.agg(F.count("*").alias("row_count"), *totals)
