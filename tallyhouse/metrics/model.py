"""Translate report requests into joins and aggregations over the star schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of_key
from tallyhouse.functions.frames import union_all
from tallyhouse.metrics.measures import (
    ORDER_ID_COLUMN,
    DimensionSum,
    Measure,
    resolve_measure,
    aggregate_fact_column,
)
from tallyhouse.metrics.request import (
    DATE_ROLES,
    Attribute,
    Request,
    excludes_null,
    selection_predicate,
    selected_values,
    top_groups,
)
from tallyhouse.operators.joins import broadcast_if_small, join_group_summary
from tallyhouse.star.schemas import FACT, GROWING_DIMENSIONS, Relationship
from tallyhouse.star.stored import Star

GROUPING_LEVEL_COLUMN = "total_level"

Selections = Mapping[Attribute, object]


class SemanticModel:
    """Computes measures grouped by attributes over a stored or derived star schema.

    Only the dimensions that a request references are joined. Where the measures allow it, sales
    are pre-aggregated by join key before joining customers and products, so the large joins see
    one row per hot key rather than all its sales. Filters on years, customers and products are
    pushed down to the scan, before any fact rows are shuffled.
    """

    def __init__(self, star: Star) -> None:
        self._star = star

    def answer(self, request: Request) -> DataFrame:
        """Return the requested attributes and measures, one row per group with sales or members."""
        group_by = request.shown()
        selections = request.selections()
        group_columns = [
            F.col(attribute.alias).alias(name) for name, attribute in group_by.items()
        ]
        if not request.measures:
            return (
                self._members([*group_by.values()], selections)
                .select(*group_columns)
                .distinct()
            )

        measures = {
            name: resolve_measure(measure)
            for name, measure in request.measured().items()
        }
        totals_df = self._groups(
            measures.values(), [*group_by.values()], selections, request.subtotals
        )
        result_df = totals_df.select(
            *([GROUPING_LEVEL_COLUMN] if request.subtotals else []),
            *group_columns,
            *(measure.value().alias(name) for name, measure in measures.items()),
        )
        return top_groups(result_df, next(iter(measures)), group_by, request.top)

    def _groups(
        self,
        measures: Collection[Measure | DimensionSum],
        group_by: Sequence[Attribute],
        selections: Selections,
        subtotals: bool,
    ) -> DataFrame:
        """Combine the fact aggregates and dimension sums into one row per group.

        A dimension that determines all ``group_by`` attributes contributes its own groups, even
        those without sales. Other dimensions' sums repeat across values of unrelated attributes.
        """
        sums_by_dimension: dict[str, list[DimensionSum]] = {}
        for measure in measures:
            if isinstance(measure, DimensionSum):
                sums_by_dimension.setdefault(measure.attribute.role, []).append(measure)
        same_grain_totals, coarser_grain_totals = [], []
        grouping_bits = _grouping_bits(group_by, subtotals)
        level_columns = [GROUPING_LEVEL_COLUMN] if subtotals else []
        for sums in sums_by_dimension.values():
            related_attributes = [
                a for a in group_by if sums[0].attribute.is_described_by(a)
            ]
            totals_df = self._dimension_totals(
                sums, related_attributes, selections, grouping_bits, level_columns
            )
            if len(related_attributes) == len(group_by):
                same_grain_totals.append(totals_df)
            else:
                coarser_grain_totals.append((related_attributes, totals_df))
        measure_columns = _deduplicate(
            column for m in measures if isinstance(m, Measure) for column in m.parts
        )
        if measure_columns or not same_grain_totals:
            same_grain_totals.append(
                self._totals(
                    measure_columns or [ORDER_ID_COLUMN],
                    group_by,
                    selections,
                    subtotals,
                )
            )
        result_df = _merge_totals(
            same_grain_totals,
            [*level_columns, *(attribute.alias for attribute in group_by)],
        )
        for related_attributes, totals_df in coarser_grain_totals:
            mask = sum(
                grouping_bits.get(attribute, 0) for attribute in related_attributes
            )
            dimension_level = (
                F.col(GROUPING_LEVEL_COLUMN).bitwiseAND(mask) if subtotals else F.lit(0)
            )
            result_df = join_group_summary(
                result_df.withColumn("_level", dimension_level),
                totals_df.withColumn("_level", dimension_level).drop(
                    GROUPING_LEVEL_COLUMN
                ),
                ["_level", *(attribute.alias for attribute in related_attributes)],
            )
        return result_df

    def _dimension_totals(
        self,
        sums: Sequence[DimensionSum],
        group_by: Sequence[Attribute],
        selections: Selections,
        grouping_bits: Mapping[Attribute, int],
        level_columns: Sequence[str],
    ) -> DataFrame:
        sum_attributes = [measure.attribute for measure in sums]
        related_selections = {
            a: selection
            for a, selection in selections.items()
            if sum_attributes[0].is_described_by(a)
        }
        return _aggregate(
            self._members([*sum_attributes, *group_by], related_selections).withColumn(
                GROUPING_LEVEL_COLUMN, F.lit(0)
            ),
            [*level_columns, *(attribute.alias for attribute in group_by)],
            [F.sum(measure.attribute.alias).alias(measure.alias) for measure in sums],
            total_over={
                a.alias: bit for a, bit in grouping_bits.items() if a in group_by
            },
        )

    def _totals(
        self,
        measure_columns: Sequence[str],
        group_by: Sequence[Attribute],
        selections: Selections,
        subtotals: bool,
    ) -> DataFrame:
        """Aggregate the fact table's ``measure_columns`` by the ``group_by`` attributes."""

        def is_additive_over(attribute: Attribute) -> bool:
            return (
                ORDER_ID_COLUMN not in measure_columns
                or not attribute.varies_within_order
            )

        pushdown_filters = {
            attribute: selection
            for attribute, selection in selections.items()
            if _requires_growing_dimension(attribute) and excludes_null(selection)
        }
        attributes = _deduplicate(
            [*group_by, *(a for a in selections if a not in pushdown_filters)]
        )
        post_agg_attributes = [
            a
            for a in attributes
            if is_additive_over(a) and _requires_growing_dimension(a)
        ]
        pre_agg_attributes = [a for a in attributes if a not in post_agg_attributes]
        level_columns = [GROUPING_LEVEL_COLUMN] if subtotals else []
        grouping_bits = _grouping_bits(group_by, subtotals)
        sum_exprs = [F.sum(column).alias(column) for column in measure_columns]

        fact_df = _push_down_year_filters(
            self._fact(measure_columns, attributes, pushdown_filters), selections
        )
        joined_df = self._attach(fact_df, pre_agg_attributes, selections)
        pre_aggregated_df = _aggregate(
            joined_df.withColumn(GROUPING_LEVEL_COLUMN, F.lit(0)),
            [
                *level_columns,
                *(a.alias for a in group_by if a in pre_agg_attributes),
                *self._links(FACT, post_agg_attributes),
            ],
            [aggregate_fact_column(column).alias(column) for column in measure_columns],
            total_over={
                a.alias: bit
                for a, bit in grouping_bits.items()
                if not is_additive_over(a)
            },
        )
        group_keys = [*level_columns, *(attribute.alias for attribute in group_by)]
        totals_df = pre_aggregated_df
        if post_agg_attributes:
            totals_df = (
                self._attach(pre_aggregated_df, post_agg_attributes, selections)
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        additive_bits = {
            a.alias: bit for a, bit in grouping_bits.items() if is_additive_over(a)
        }
        return (
            _aggregate(totals_df, group_keys, sum_exprs, additive_bits)
            if additive_bits
            else totals_df
        )

    def _fact(
        self,
        measure_columns: Sequence[str],
        attributes: Sequence[Attribute],
        pushdown_filters: Selections,
    ) -> DataFrame:
        """Read the required fact columns for sales whose members match ``pushdown_filters``."""
        attribute_columns = {
            attribute.alias: attribute.column
            for attribute in attributes
            if not attribute.route
        }
        join_keys = self._links(FACT, [*attributes, *pushdown_filters])
        columns_by_alias = (
            {name: name for name in ("year", *measure_columns)}
            | join_keys
            | attribute_columns
        )
        relationships = _deduplicate(
            attribute.route[0] for attribute in pushdown_filters
        )
        key_dfs = [self._selected_keys(rel, pushdown_filters) for rel in relationships]
        return _select_with_aliases(
            self._star.sales_of(key_dfs, *_deduplicate(columns_by_alias.values())),
            columns_by_alias,
        )

    def _selected_keys(
        self, relationship: Relationship, selections: Selections
    ) -> DataFrame:
        """Return the fact join key values of the dimension members that match the filters."""
        foreign_key, dimension_key = self._star.join_columns(relationship)
        key_attribute = Attribute(relationship.to_table, dimension_key)
        related_selections = {
            a: selection
            for a, selection in selections.items()
            if key_attribute.is_described_by(a)
        }
        keys_df = self._members([key_attribute], related_selections).select(
            F.col(key_attribute.alias).alias(foreign_key)
        )
        return broadcast_if_small(keys_df, keys_df.count())

    def _members(
        self, output_attributes: Sequence[Attribute], selections: Selections
    ) -> DataFrame:
        """Return the filtered rows of the one table that determines all the given attributes."""
        attributes = _deduplicate([*output_attributes, *selections])
        base_attribute = min(attributes, key=lambda attribute: len(attribute.route))
        if not all(map(base_attribute.is_described_by, attributes)):
            raise ValueError(
                "attributes of unrelated tables need a measure to relate them"
            )
        table_attributes = [
            attribute
            for attribute in attributes
            if attribute.role == base_attribute.role
        ]
        df = self._read(
            base_attribute.table,
            self._links(base_attribute.table, attributes),
            table_attributes,
        )
        return self._attach(
            df, attributes, selections, steps_taken=len(base_attribute.route)
        )

    def _attach(
        self,
        df: DataFrame,
        attributes: Sequence[Attribute],
        selections: Selections,
        steps_taken: int = 0,
    ) -> DataFrame:
        """Left-join ``attributes`` onto ``df`` and apply their filters."""
        for relationship in _deduplicate(
            rel for a in attributes for rel in a.route[steps_taken:]
        ):
            table = relationship.to_table
            join_key = _join_key_alias(relationship)
            _, dimension_key = self._star.join_columns(relationship)
            table_attributes = [
                a for a in attributes if a.route[-1:] == (relationship,)
            ]
            dimension_df = self._read(
                table,
                {join_key: dimension_key} | self._links(table, attributes),
                table_attributes,
            )
            df = df.join(dimension_df, join_key, "left")
        return _apply_selections(df, attributes, selections)

    def _links(self, table: str, attributes: Iterable[Attribute]) -> dict[str, str]:
        """Map join key aliases to the foreign keys in ``table`` needed to reach ``attributes``."""
        relationships = (
            rel for a in attributes for rel in a.route if rel.from_table == table
        )
        return {
            _join_key_alias(rel): self._star.join_columns(rel)[0]
            for rel in relationships
        }

    def _read(
        self, table: str, columns: Mapping[str, str], attributes: Sequence[Attribute]
    ) -> DataFrame:
        """Read ``columns`` and ``attributes`` from a table, renamed to their aliases."""
        columns_by_alias = {
            **columns,
            **{attribute.alias: attribute.column for attribute in attributes},
        }
        return _select_with_aliases(
            self._star.table(table, *_deduplicate(columns_by_alias.values())),
            columns_by_alias,
        )


def _select_with_aliases(
    df: DataFrame, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *(f"{column} AS {alias}" for alias, column in columns_by_alias.items())
    )


def _join_key_alias(relationship: Relationship) -> str:
    return f"_via_{relationship.from_column}"


def _requires_growing_dimension(attribute: Attribute) -> bool:
    return any(rel.to_table in GROWING_DIMENSIONS for rel in attribute.route)


def _grouping_bits(
    group_by: Sequence[Attribute], subtotals: bool
) -> dict[Attribute, int]:
    return (
        {attribute: 1 << n for n, attribute in enumerate(reversed(group_by))}
        if subtotals
        else {}
    )


def _push_down_year_filters(fact_df: DataFrame, selections: Selections) -> DataFrame:
    """Push year filters down to the scan as date ranges, and prune partitions by order year."""
    for year_attribute in (Attribute(role, "year") for role in DATE_ROLES):
        years = selected_values(selections.get(year_attribute))
        if years and None not in years:
            date_column = _join_key_alias(year_attribute.route[0])
            bounds = [
                F.lit(int(min(years)) * 10000 + 101),
                F.lit(int(max(years)) * 10000 + 1231),
            ]
            if dict(fact_df.dtypes)[date_column] == "date":
                bounds = map(date_of_key, bounds)
            fact_df = fact_df.where(F.col(date_column).between(*bounds))
            if year_attribute.role == "order_date":
                fact_df = fact_df.where(selection_predicate("year", years))
    return fact_df


def _merge_totals(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge aggregates into one row per group found in any input, with the columns of all."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    agg_exprs = (
        F.max(name).alias(name) for name in union_df.columns if name not in keys
    )
    return union_df.groupBy(*keys).agg(*agg_exprs)


def _apply_selections(
    df: DataFrame, attributes: Sequence[Attribute], selections: Selections
) -> DataFrame:
    for attribute, selection in selections.items():
        if attribute in attributes:
            df = df.where(selection_predicate(attribute.alias, selection))
    return df


def _aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    total_over: Mapping[str, int],
) -> DataFrame:
    """Group by ``keys`` and subtotal each subset of ``total_over``, setting its grouping bits."""
    if not total_over:
        return df.groupBy(*keys).agg(*agg_exprs)
    subset_sizes = range(len(total_over) + 1)
    excluded_subsets = (
        subset for size in subset_sizes for subset in combinations(total_over, size)
    )
    grouping_sets = [
        [key for key in keys if key not in subset] for subset in excluded_subsets
    ]
    grouping_mask = sum(
        F.grouping(key).cast("int") * bit for key, bit in total_over.items()
    )
    grouped_df = df.groupingSets(grouping_sets, *keys).agg(
        *agg_exprs, grouping_mask.alias("_bits")
    )
    return grouped_df.withColumn(
        GROUPING_LEVEL_COLUMN, F.col(GROUPING_LEVEL_COLUMN) + F.col("_bits")
    ).drop("_bits")


def _deduplicate(values: Iterable) -> list:
    return list(dict.fromkeys(values))
