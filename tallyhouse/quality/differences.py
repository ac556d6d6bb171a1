"""Line-level diff of the sales in two star schemas, independent of their surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.quality.findings import QualityError
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.lookups import prepare_dimension_for_join
from tallyhouse.star.schemas import (
    FACT,
    GROWING_DIMENSIONS,
    RELATIONSHIPS,
    Relationship,
    natural_key,
    star_schema,
)
from tallyhouse.star.stored import Star

_SURROGATE_KEY_RELATIONSHIPS = [
    rel for rel in RELATIONSHIPS if rel.to_table != "dim_date"
]
_HASH_COLUMNS = ("digest_0", "digest_1")


def sales_differences(old: Star, new: Star) -> DataFrame:
    """Return one row per ``line_id`` whose row count or values differ between the fact tables.

    ``changed_columns`` lists the differing columns in schema order, and is empty if the line exists
    on only one side. Surrogate keys are resolved to natural keys before comparison.

    Lines with the same row count and 128-bit hash on both sides are treated as unchanged. Full rows
    are shuffled for a column-by-column comparison only for the remaining lines.
    """
    changed_filter = BloomFilter(materialize(_find_changed_lines(old, new)), "line_id")
    before, after = F.col("before"), F.col("after")
    joined_df = _lines(old, changed_filter, "before").join(
        _lines(new, changed_filter, "after"), "line_id", "full"
    )
    in_both = before.isNotNull() & after.isNotNull()
    changed_columns = (
        F.when(in_both & ~before[name].eqNullSafe(after[name]), name)
        for name in star_schema(FACT).names[1:]
    )
    revenue_delta = F.zeroifnull("after.revenue") - F.zeroifnull("before.revenue")
    return joined_df.select(
        "line_id",
        F.zeroifnull(before["rows"]).alias("rows_before"),
        F.zeroifnull(after["rows"]).alias("rows_after"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        revenue_delta.alias("revenue_change_usd"),
    ).where("rows_before <> rows_after OR changed_columns <> ''")


def check_differences(diff_df: DataFrame, old: Star, new: Star) -> None:
    """Raise :class:`QualityError` unless the line-level deltas sum to the total revenue change."""
    total_delta = _sum_amount(new.table(FACT), "extended_price_usd")
    total_delta -= _sum_amount(old.table(FACT), "extended_price_usd")
    explained_delta = _sum_amount(diff_df, "revenue_change_usd")
    if explained_delta != total_delta:
        raise QualityError(
            f"revenue moved by {total_delta}, but the differences explain {explained_delta}"
        )


def _find_changed_lines(old: Star, new: Star) -> DataFrame:
    """Return each ``line_id`` with mismatched row counts or row hashes across the fact tables."""
    hashes_df = _compute_row_hashes(old).withColumn("side", F.lit(-1))
    hashes_df = hashes_df.unionByName(
        _compute_row_hashes(new).withColumn("side", F.lit(1))
    )
    min_hash, max_hash = (
        F.struct(*map(agg_fn, _HASH_COLUMNS)) for agg_fn in (F.min, F.max)
    )
    is_changed = ((min_hash != max_hash) | (F.sum("side") != 0)).alias("is_changed")
    return (
        hashes_df.groupBy("line_id")
        .agg(is_changed)
        .where("is_changed")
        .select("line_id")
    )


def _compute_row_hashes(star: Star) -> DataFrame:
    """Return each fact row's ``line_id`` and two differently seeded hashes of its values.

    Customers and products are joined last, so rows are narrow if those joins require a shuffle.
    """
    large_dim_rels = [
        rel
        for rel in _SURROGATE_KEY_RELATIONSHIPS
        if rel.to_table in GROWING_DIMENSIONS
    ]
    key_columns = [rel.from_column for rel in large_dim_rels]
    value_columns = [
        name for name in star_schema(FACT).names[1:] if name not in key_columns
    ]
    small_dim_rels = (
        rel for rel in _SURROGATE_KEY_RELATIONSHIPS if rel not in large_dim_rels
    )
    sales_df = _with_natural_keys(
        star.table(FACT, *value_columns, *key_columns), star, small_dim_rels
    )
    partial_hashes = (
        _null_safe_hash(F.lit(seed), value_columns).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    sales_df = _with_natural_keys(
        sales_df.select("line_id", *key_columns, *partial_hashes), star, large_dim_rels
    )
    return sales_df.select(
        "line_id",
        *(
            _null_safe_hash(F.col(name), key_columns).alias(name)
            for name in _HASH_COLUMNS
        ),
    )


def _null_safe_hash(seed: Column, columns: list[str]) -> Column:
    """Hash ``columns`` together with a null bitmask, because Spark's hash skips nulls."""
    null_mask_sql = " + ".join(
        f"if(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )
    return F.xxhash64(seed, F.expr(null_mask_sql), *columns)


def _with_natural_keys(
    sales_df: DataFrame, star: Star, relationships: Iterable[Relationship]
) -> DataFrame:
    """Replace each relationship's surrogate key with the dimension's natural key."""
    for rel in relationships:
        join_key = rel.from_column
        lookup_df = prepare_dimension_for_join(
            star, rel.to_table, join_key, natural_key(rel.to_table)
        )
        sales_df = sales_df.join(
            lookup_df.toDF(join_key, "_id"), join_key, "left"
        ).drop(join_key)
        sales_df = sales_df.withColumnRenamed("_id", join_key)
    return sales_df


def _lines(star: Star, line_filter: BloomFilter, struct_name: str) -> DataFrame:
    """Return each ``line_id`` passing ``line_filter``, with its values nested in ``struct_name``.

    Assumes that rows sharing a ``line_id`` are exact duplicates.
    """
    columns = star_schema(FACT).names[1:]
    sales_df = _with_natural_keys(
        line_filter.candidates(star.table(FACT, *columns)),
        star,
        _SURROGATE_KEY_RELATIONSHIPS,
    )
    lines_df = sales_df.groupBy(*columns).agg(
        F.count("*").alias("rows"), F.sum("extended_price_usd").alias("revenue")
    )
    return lines_df.select("line_id", F.struct("*").alias(struct_name))


def _sum_amount(df: DataFrame, amount_column: str) -> Decimal:
    return df.agg(F.zeroifnull(F.sum(amount_column))).first()[0]
