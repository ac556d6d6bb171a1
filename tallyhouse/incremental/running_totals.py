"""Persisted aggregates for the marts, updated incrementally from added and removed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import conform_to_schema, union_all
from tallyhouse.marts.totals import SalesTotals, Totals
from tallyhouse.operators.joins import KeySet
from tallyhouse.session import run_concurrently
from tallyhouse.settings import RunSettings
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.exports import OverlayTableSource, TableSource
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.star.schemas import FACT
from tallyhouse.star.stored import StoredStar

_DATE_BOUND_AGGREGATES = {"first_date_key": F.min, "last_date_key": F.max}


def update_totals(
    table: BatchTable,
    batch_id: int,
    removed: DataFrame,
    added: DataFrame,
    keys: Sequence[str],
) -> None:
    """Update ``table`` by subtracting the ``removed`` totals and adding the ``added`` totals.

    All columns except ``keys`` and the date bounds are sums. A sum becomes null when its
    ``<sum>_terms`` count reaches 0, and a group is dropped when its ``total_lines`` reaches 0.
    """
    table.replace(
        batch_id,
        _compute_updated_totals(
            table.before(batch_id, like=added), removed, added, keys
        ),
    )


def _compute_updated_totals(
    stored: DataFrame, removed: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the rows that :func:`update_totals` writes. Date bounds can only widen."""
    sum_columns = [
        name for name in added.columns if name not in (*keys, *_DATE_BOUND_AGGREGATES)
    ]
    date_bounds = [
        agg(name).alias(name)
        for name, agg in _DATE_BOUND_AGGREGATES.items()
        if name in added.columns
    ]

    def build_sum(name: str) -> Column:
        count_column = f"{name}_terms"
        return (
            F.when(F.sum(count_column) > 0, F.sum(name))
            if count_column in sum_columns
            else F.sum(name)
        ).alias(name)

    retractions = removed.withColumns({name: -F.col(name) for name in sum_columns})
    combined = union_all([stored, retractions, added])
    totals = (
        combined.groupBy(*keys)
        .agg(*map(build_sum, sum_columns), *date_bounds)
        .where("total_lines > 0")
    )
    return conform_to_schema(totals, added.schema)


class RunningTotals:
    """Persisted :class:`Totals` for the ``silver`` fact table, which is updated by whole orders."""

    def __init__(
        self, state_store: TableStore, silver: TableSource, settings: RunSettings
    ) -> None:
        self._silver = silver
        self._settings = settings
        self._accounts = BatchTable(state_store, "account_totals")
        self._products = BatchTable(state_store, "product_totals")
        self._categories = BatchTable(state_store, "category_totals")
        self._months = BatchTable(state_store, "month_totals")

    def accounts(self, *columns: str) -> DataFrame:
        """Return totals by ``account`` and ``territory_key``."""
        return self._accounts.read()

    def products(self, *columns: str) -> DataFrame:
        """Return totals by ``product_key`` and its ``category_key``."""
        return self._products.read()

    def categories(self) -> DataFrame:
        """Return totals by ``category_key``."""
        return self._categories.read()

    def months(self) -> DataFrame:
        """Return monthly totals, keyed by ``year`` and the month's first ``date_key``."""
        return self._months.read()

    def apply(self, batch_id: int, removed: DataFrame, added: DataFrame) -> None:
        """Update all totals for a batch that replaced the ``removed`` fact rows with ``added``."""
        removed_totals = self._totals_of(removed)
        added_totals = self._totals_of(added)

        def update_table(
            table: BatchTable, aggregate: Callable[[Totals], DataFrame], *keys: str
        ) -> None:
            update_totals(
                table,
                batch_id,
                aggregate(removed_totals),
                aggregate(added_totals),
                keys,
            )

        def aggregate_by_product(totals: Totals) -> DataFrame:
            return totals.products("category_key")

        jobs = [
            partial(self._correct_accounts, batch_id, removed, added),
            partial(
                update_table,
                self._products,
                aggregate_by_product,
                "product_key",
                "category_key",
            ),
            partial(
                update_table, self._categories, SalesTotals.categories, "category_key"
            ),
            partial(update_table, self._months, SalesTotals.months, "year", "date_key"),
        ]
        run_concurrently(added.sparkSession, jobs)

    def _correct_accounts(
        self, batch_id: int, removed: DataFrame, added: DataFrame
    ) -> None:
        """Update the account totals.

        Min and max dates cannot be retracted, so accounts that lose a sales date are recomputed.
        """

        def with_join_key(df: DataFrame, key: str) -> DataFrame:
            # Surrogate keys start at 1, so 0 is free for sales with an unknown customer.
            return df.withColumn("number", F.zeroifnull(key))

        def aggregate_by_account(sales: DataFrame) -> DataFrame:
            return self._totals_of(sales).accounts("territory_key")

        daily_keys = ("customer_key", "territory_key", "date_key")
        removed_dates = materialize(
            removed.select(*daily_keys).subtract(added.select(*daily_keys))
        )
        recompute_keys = KeySet.of(
            with_join_key(removed_dates, "customer_key"), "number"
        )
        recomputed = aggregate_by_account(
            recompute_keys.matching(
                with_join_key(self._silver.read(FACT), "customer_key")
            )
        )
        stored = self._accounts.before(batch_id, like=recomputed)
        updated = _compute_updated_totals(
            stored,
            aggregate_by_account(removed),
            aggregate_by_account(added),
            ["account", "territory_key"],
        )
        other_accounts = recompute_keys.others(with_join_key(updated, "account")).drop(
            "number"
        )
        self._accounts.replace(batch_id, recomputed.unionByName(other_accounts))

    def _totals_of(self, sales: DataFrame) -> SalesTotals:
        star = StoredStar(OverlayTableSource(self._silver, **{FACT: sales}))
        return SalesTotals(star, self._settings, count_values=True)
