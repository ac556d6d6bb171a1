"""Sales by customer, product, territory, month, category and market."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of_key, years_until
from tallyhouse.functions.frames import conform_to_schema
from tallyhouse.functions.money import growth, ratio, ratio_or_zero
from tallyhouse.marts.schemas import mart_schema
from tallyhouse.marts.totals import REVENUE, SalesTotals, Totals
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ordering import rank_descending
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.schemas import RELATIONSHIP_BY_FOREIGN_KEY
from tallyhouse.star.stored import Star, with_dimension_attributes


class SalesMarts:
    """Computes the marts from a star schema.

    Every mart aggregates on the fact table's narrow keys before joining dimension attributes.
    Unpartitioned windows run only over month, territory and category aggregates.
    """

    def __init__(
        self,
        star: Star,
        settings: RunSettings | None = None,
        totals: Totals | None = None,
    ) -> None:
        """If ``totals`` is provided, only dimension tables are read from ``star``."""
        self._star = star
        self._settings = settings or RunSettings()
        self._years = tuple(self._settings.report_years)
        self._totals = totals or SalesTotals(star, self._settings)
        _, self._customer = star.join_columns(
            RELATIONSHIP_BY_FOREIGN_KEY["customer_key"]
        )
        self._builders = {
            "gold_sales_by_customer": self._by_customer,
            "gold_sales_by_product": self._by_product,
            "gold_sales_by_territory": self._by_territory,
            "gold_sales_by_month": self._by_month,
            "gold_product_category_performance": self._by_category,
            "gold_international_vs_domestic": self._by_market,
        }

    def table(self, mart: str) -> DataFrame:
        """Build ``mart`` in its declared schema, with ``refreshed_at`` set to the run time."""
        revenue = F.col(REVENUE)
        mart_df = self._builders[mart]().withColumns(
            {
                "gross_margin_pct": ratio_or_zero(
                    F.col("total_gross_profit_usd"), revenue, 4
                ),
                "avg_order_value_usd": ratio(revenue, F.col("total_orders"), 2),
                "refreshed_at": F.lit(self._settings.run_at),
            }
        )
        return conform_to_schema(mart_df, mart_schema(mart, self._years))

    def _by_customer(self) -> DataFrame:
        """Aggregate sales by customer. Null and unknown customers share one row with a null key."""
        id_cols = ("customer_key", "customer_id", "company_name")
        customer_cols = (*id_cols, "country_code", "is_domestic", "customer_segment")
        count_cols = ("total_lines", *(f"orders_{year}" for year in self._years))
        totals_df = (
            self._with_customer(self._totals.accounts(), *customer_cols)
            .groupBy(*customer_cols)
            .agg(
                *self._added_up("total_cost_usd", *count_cols),
                date_of_key(F.min("first_date_key")).alias("first_order_date"),
                date_of_key(F.max("last_date_key")).alias("last_order_date"),
            )
        )
        return rank_descending(
            materialize(totals_df), REVENUE, "customer_rank"
        ).withColumns(
            {
                "avg_lines_per_order": ratio(
                    F.col("total_lines"), F.col("total_orders"), 2
                ),
                "years_as_customer": years_until(
                    F.col("first_order_date"), self._settings.as_of
                ),
            }
        )

    def _by_product(self) -> DataFrame:
        totals_df = self._totals.products().drop("category_key")
        ranked_df = rank_descending(materialize(totals_df), REVENUE, "product_rank")
        product_cols = ("product_id", "product_code", "product_name", "list_price_usd")
        category_cols = ("category_key", "category_name", "is_capital_equip")
        price_to_list_ratio = ratio_or_zero(
            F.col("avg_selling_price_usd"), F.col("list_price_usd"), 4
        )
        return (
            with_dimension_attributes(
                ranked_df, self._star, "dim_product", *product_cols, *category_cols
            )
            .withColumn("avg_selling_price_usd", _avg_selling_price())
            .withColumn("price_to_list_ratio", price_to_list_ratio)
        )

    def _by_territory(self) -> DataFrame:
        """Aggregate by territory, split into domestic, international and unclassified customers."""
        accounts_df = self._totals.accounts("territory_key")
        totals_df = (
            self._with_customer(accounts_df, "customer_id", "is_domestic")
            .groupBy("territory_key", "is_domestic")
            .agg(*self._added_up(), F.count("customer_id").alias("total_customers"))
        )
        territory_cols = (
            "territory_id",
            "territory_name",
            "territory_type",
            "region_code",
        )
        return self._with_growth_and_share(
            with_dimension_attributes(
                totals_df, self._star, "dim_territory", *territory_cols
            )
        )

    def _by_month(self) -> DataFrame:
        """Aggregate by month. Sales outside the date dimension get one null-month row per year."""
        month_cols = ("month", "year_month", "month_name", "fiscal_month")
        quarter_cols = ("quarter", "quarter_name", "fiscal_quarter")
        monthly_df = with_dimension_attributes(
            self._totals.months(), self._star, "dim_date", *month_cols, *quarter_cols
        )
        return with_monthly_trend(monthly_df).withColumn("fiscal_year", F.col("year"))

    def _by_category(self) -> DataFrame:
        products_by_category = self._totals.products("category_key").groupBy(
            "category_key"
        )
        product_counts_df = products_by_category.agg(
            F.count("product_key").alias("product_count")
        )
        totals_df = join_group_summary(
            self._totals.categories(), product_counts_df, ["category_key"]
        )
        category_cols = ("category_id", "category_name", "is_capital_equip")
        categories_df = with_dimension_attributes(
            totals_df, self._star, "dim_product_category", *category_cols
        )
        rank = F.rank().over(Window.orderBy(F.desc_nulls_last(REVENUE)))
        return self._with_growth_and_share(categories_df).withColumns(
            {"avg_selling_price_usd": _avg_selling_price(), "category_rank": rank}
        )

    def _by_market(self) -> DataFrame:
        """Aggregate by market. Unclassified customers get a separate row, labelled international.

        Each customer has one country, so customer counts are additive across countries, and a
        single aggregation computes both a market's totals and its top country.
        """
        accounts_df = self._totals.accounts()
        countries_df = (
            self._with_customer(
                accounts_df, "customer_id", "is_domestic", "country_code"
            )
            .groupBy("is_domestic", "country_code")
            .agg(
                *self._added_up(),
                F.count_distinct("customer_id").alias("total_customers"),
            )
        )
        revenue = F.col(REVENUE)
        country_code = F.col("country_code")
        is_domestic = F.col("is_domestic")
        top_country = F.min_by(
            country_code,
            F.struct(revenue.isNull(), -revenue, country_code.isNull(), country_code),
        )
        markets_df = countries_df.groupBy("is_domestic").agg(
            *self._added_up("total_customers"),
            F.when(is_domestic.isNotNull(), top_country).alias(
                "top_country_by_revenue"
            ),
            F.when(is_domestic, "Domestic").otherwise("International").alias("segment"),
        )
        return self._with_growth_and_share(markets_df)

    def _with_customer(self, accounts_df: DataFrame, *attributes: str) -> DataFrame:
        """Join customer attributes to pre-aggregated totals, which avoids skew from hot keys."""
        customers_df = self._star.table(
            "dim_customer", *dict.fromkeys([self._customer, *attributes])
        )
        lookup_df = customers_df.select(
            F.col(self._customer).alias("account"), *attributes
        )
        return accounts_df.join(lookup_df, "account", "left")

    def _added_up(self, *extra_cols: str) -> list[Column]:
        """Return sum expressions that roll up revenue, profit, orders and ``extra_cols``."""
        yearly_cols = (f"revenue_{year}_usd" for year in self._years)
        measure_cols = (
            REVENUE,
            *yearly_cols,
            "total_gross_profit_usd",
            "total_orders",
            *extra_cols,
        )
        return [F.sum(name).alias(name) for name in measure_cols]

    def _with_growth_and_share(self, totals_df: DataFrame) -> DataFrame:
        growth_exprs = {
            f"yoy_growth_{prev_year}_{year}": growth(
                F.col(f"revenue_{year}_usd"), F.col(f"revenue_{prev_year}_usd")
            )
            for prev_year, year in pairwise(self._years)
        }
        revenue_share = ratio(
            F.col(REVENUE), F.sum(REVENUE).over(Window.partitionBy()), 4
        )
        return totals_df.withColumns(
            {**growth_exprs, "pct_of_total_revenue": revenue_share}
        )


def with_monthly_trend(monthly_df: DataFrame) -> DataFrame:
    """Add prior-year revenue, growth and a rolling three-month total to revenue by year and month.

    The window offsets count rows, not calendar months, so a month without sales shifts the
    comparison. The ``dq_month_coverage`` check detects such gaps.
    """
    month_window = Window.orderBy("year", "month")
    prior_year_revenue = F.lag(REVENUE, 12).over(month_window)
    return monthly_df.withColumns(
        {
            "prior_year_revenue_usd": prior_year_revenue,
            "yoy_growth_pct": growth(F.col(REVENUE), prior_year_revenue),
            "rolling_3m_revenue_usd": F.sum(REVENUE).over(
                month_window.rowsBetween(-2, 0)
            ),
        }
    )


def _avg_selling_price() -> Column:
    return ratio_or_zero(F.col(REVENUE), F.col("total_units_sold"), 2)
