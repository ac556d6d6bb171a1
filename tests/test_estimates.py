"""Check that approximate results stay within their documented error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhouse.analysis import queries as analysis
from tallyhouse.quality import queries as quality
from tests.comparison import query_reference_rows, rows_by_key, run_sql
from tests.exports import read_export


@pytest.fixture(params=["large_sample_dir", "scrambled_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, quantile, values, accuracy):
    """Assert ``estimate`` is in the sorted ``values``, with rank error at most n / accuracy + 1."""
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = len(values) / accuracy + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_margin_quartiles(spark, folder):
    sql = "SELECT gross_margin_pct AS margin FROM sales_lines_usd WHERE margin IS NOT NULL"
    margins = sorted(row["margin"] for row in query_reference_rows(folder, sql))
    (actual,) = quality.dq_margin_distribution(spark, folder).collect()
    assert actual.value_count == len(margins)
    assert (actual.min_margin, actual.max_margin) == (margins[0], margins[-1])
    for column, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
        assert_quantile(actual[column], quantile, margins, accuracy=10_000)


def test_segment_thresholds_and_sizes(spark, folder):
    sql = "SELECT total_revenue_usd AS total FROM customer_segments WHERE total IS NOT NULL"
    totals = sorted(row["total"] for row in query_reference_rows(folder, sql))
    ((count, p60, p90, *segment_sizes),) = analysis.segment_thresholds_approx(
        spark, folder
    ).collect()
    assert_quantile(p60, 0.6, totals, accuracy=10_000)
    assert_quantile(p90, 0.9, totals, accuracy=10_000)
    below_p60 = bisect_left(totals, p60)
    below_p90 = bisect_left(totals, p90)
    assert count == len(totals)
    assert segment_sizes == [count - below_p90, below_p90 - below_p60, below_p60]


def test_order_value_quantiles(spark, folder):
    sql = """SELECT territory_id, year(order_date) AS year,
                    list_sort(list(amount::DOUBLE)) AS values
             FROM order_values JOIN raw_sales_orders USING (order_id)
             WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (r["territory_id"], r["year"]): r["values"]
        for r in query_reference_rows(folder, sql)
    }
    actual = rows_by_key(
        analysis.approx_order_value_quantiles(spark, folder), "territory_id", "year"
    )
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert (actual[key].order_count, actual[key].max_usd) == (
            len(values),
            values[-1],
        )
        for column, quantile in {
            "p50_usd": 0.5,
            "p90_usd": 0.9,
            "p99_usd": 0.99,
        }.items():
            assert_quantile(actual[key][column], quantile, values, accuracy=1_000)


def test_distinct_counts_at_every_grain(spark, folder):
    sql = """SELECT CASE grouping(year, month, territory_id) WHEN 0 THEN 'month' WHEN 2 THEN 'year'
                         WHEN 6 THEN 'territory' ELSE 'all' END,
                    year, month, territory_id,
                    count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
             FROM (SELECT *, year(order_date) AS year, month(order_date) AS month FROM priced_lines)
             WHERE year BETWEEN 2022 AND 2024 GROUP BY ROLLUP (territory_id, year, month)"""
    expected = [tuple(row.values()) for row in query_reference_rows(folder, sql)]
    actual = analysis.approx_distinct_rollup(spark, folder).collect()
    assert len(actual) == len(expected)
    assert {row[:4]: row[4:] for row in actual} == {
        tuple(key): (
            line_count,
            approx_count(order_count),
            approx_count(customer_count),
        )
        for *key, line_count, order_count, customer_count in expected
    }


def test_column_profile(spark, folder):
    profile = quality.dq_column_profile(spark, folder).collect()
    assert len(profile) == 10 + 16 + 19 + 11
    for table, column, *actual in profile:
        max_length_sql = f"if(typeof(first({column})) = 'VARCHAR', max(length({column}::VARCHAR)), NULL)"
        stats_sql = f"count(*), count(*) - count({column}), {max_length_sql}, count(DISTINCT {column})"
        (row,) = run_sql(folder, f"SELECT {stats_sql} FROM {table}").to_pylist()
        *exact_stats, distinct_count = row.values()
        assert actual == [*exact_stats, approx_count(distinct_count)], (table, column)


def test_estimates_handle_empty_input(spark, make_exports):
    export_dir = make_exports()
    assert quality.dq_margin_distribution(spark, export_dir).collect() == [
        (0, *[None] * 5)
    ]
    assert analysis.segment_thresholds_approx(spark, export_dir).collect() == [
        (0, None, None, 0, 0, 0)
    ]
    assert analysis.approx_distinct_rollup(spark, export_dir).isEmpty()
    profile = quality.dq_column_profile(spark, export_dir).collect()
    assert {row[2:] for row in profile} == {(0, 0, None, 0)}


def test_preview_returns_up_to_five_full_rows_per_table(spark, firm_dir):
    preview_rows = quality.table_preview(spark, firm_dir).collect()
    for table, count in {
        "raw_products": 4,
        "raw_customers": 5,
        "raw_sales_order_lines": 5,
    }.items():
        source_rows = read_export(firm_dir, table)
        key_col = next(iter(source_rows[0]))
        rows = [row for row in preview_rows if row.table_name == table]
        assert sorted(row.row_no for row in rows) == list(range(1, count + 1))
        assert Counter(row.row_id for row in rows) <= Counter(
            row[key_col] for row in source_rows
        )
        for row in rows:
            record = json.loads(row.row_json)
            assert (
                list(record) == list(source_rows[0]) and record[key_col] == row.row_id
            )
