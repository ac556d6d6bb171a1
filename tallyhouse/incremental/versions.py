"""Row version resolution: keep the latest ``created_at``, then the highest ``update_id``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.joins import KeySet
from tallyhouse.sources.exports import OverlayTableSource, TableSource
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.pricing import daily_rates


def get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per key. On a timestamp tie, a null ``update_id`` ranks lowest.

    Uses an aggregate rather than a window, so each task shuffles only its latest version per key.
    """
    latest = F.max_by(F.struct(*versions.columns), F.struct("created_at", "update_id"))
    return versions.groupBy(*keys).agg(latest.alias("newest")).select("newest.*")


def resolve_duplicate_keys(
    df: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``deduplicate(df)``, bypassing unique keys where possible.

    ``deduplicate`` must operate per integer ``key`` and leave rows with a unique key unchanged.
    Keys are counted first, so only rows with duplicate or null keys need to be shuffled in full.
    """
    duplicate_ids = materialize(df.groupBy(key).count().where("count > 1").select(key))
    duplicate_keys = KeySet.of(duplicate_ids, key)
    has_key = F.isnotnull(key)
    if not duplicate_keys.is_broadcast:
        return materialize(deduplicate(df))
    candidates = duplicate_keys.matching(df).unionByName(df.where(~has_key))
    return duplicate_keys.others(df.where(has_key)).unionByName(
        materialize(deduplicate(candidates))
    )


def get_applicable_updates(
    updates: DataFrame, stored: DataFrame, key: str
) -> DataFrame:
    """Return the latest update per key, unless the stored row is at least as recent.

    ``stored`` must contain the key, ``created_at`` and ``update_id``. The matching row is attached
    as the ``stored`` struct, which is null for a new key. Only stored rows that have an update are
    shuffled.
    """
    current = (
        KeySet.of(updates, key)
        .matching(stored)
        .select(key, F.struct("*").alias("stored"))
    )
    is_newer = F.struct("created_at", "update_id") > F.struct(
        "stored.created_at", "stored.update_id"
    )
    joined = get_latest_versions(updates, key).join(current, key, "left")
    return joined.where(F.col("stored").isNull() | is_newer)


def get_original_tables(raw: TableSource) -> TableSource:
    """Return the raw tables without exchange rate corrections."""
    rates = raw.read("raw_exchange_rates")
    original_rates = daily_rates(rates, corrected=False).selectExpr(
        "0L AS rate_id",
        "rate_date",
        "currency_code AS to_currency",
        "fx_rate AS exchange_rate",
    )
    return OverlayTableSource(
        raw, raw_exchange_rates=union_all([rates.limit(0), original_rates])
    )


def get_corrected_tables(raw: TableSource) -> TableSource:
    """Return the raw tables with deduplicated lines and the latest order and customer versions."""

    def apply_updates(base_table: str, updates_table: str, key: str) -> DataFrame:
        versions = union_all([raw.read(base_table), raw.read(updates_table)])
        updated_keys = KeySet.of(raw.read(updates_table), key)
        latest = get_latest_versions(updated_keys.matching(versions), key).drop(
            "update_id"
        )
        return materialize(
            updated_keys.others(raw.read(base_table)).unionByName(latest)
        )

    lines = raw.read("raw_sales_order_lines")
    return OverlayTableSource(
        raw,
        raw_sales_order_lines=resolve_duplicate_keys(
            lines, "line_id", lambda df: df.distinct()
        ),
        raw_sales_orders=apply_updates(
            "raw_sales_orders", "raw_order_updates", "order_id"
        ),
        raw_customers=apply_updates(
            "raw_customers", "raw_customer_updates", "customer_id"
        ),
    )
