"""Generate the calendar for the ``dim_date`` dimension."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Weeks are ISO weeks, day_of_week starts at 0 for Sunday, and the fiscal year is the calendar
# year. Labels are formatted as "FY2022-Q1", "Q1 2022" and "2022-01".
_DAY_COLUMNS = {
    "date_key": "year(full_date) * 10000 + month(full_date) * 100 + day(full_date)",
    "full_date": "full_date",
    "year": "year(full_date)",
    "quarter": "quarter(full_date)",
    "month": "month(full_date)",
    "month_name": "date_format(full_date, 'MMMM')",
    "month_name_short": "date_format(full_date, 'MMM')",
    "week_of_year": "weekofyear(full_date)",
    "day_of_week": "dayofweek(full_date) - 1",
    "day_name": "date_format(full_date, 'EEEE')",
    "day_of_month": "day(full_date)",
    "day_of_year": "dayofyear(full_date)",
    "is_weekend": "weekday(full_date) >= 5",
    "is_weekday": "weekday(full_date) < 5",
    "fiscal_year": "year(full_date)",
    "fiscal_quarter": "quarter(full_date)",
    "fiscal_month": "month(full_date)",
    "fiscal_period_name": "concat('FY', year(full_date), '-Q', quarter(full_date))",
    "quarter_name": "date_format(full_date, 'QQQ yyyy')",
    "year_month": "date_format(full_date, 'yyyy-MM')",
}


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, columns: Iterable[str]
) -> DataFrame:
    """Generate the requested ``dim_date`` columns for each day in the inclusive date range."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS full_date"
    )
    return dates_df.selectExpr(*(f"{_DAY_COLUMNS[name]} AS {name}" for name in columns))
