"""Check that sales diffs detect every change and skip full comparison of unchanged lines."""

from tallyhouse.functions.frames import conform_to_schema
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.quality.differences import sales_differences
from tallyhouse.sources.exports import OverlayTableSource
from tallyhouse.star.schemas import FACT, star_schema
from tallyhouse.star.stored import StoredStar
from tests.comparison import row_multiset


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id * 1000003, 0) AS id")
    keys_df = df.where("id IS NULL OR id % 10 = 0")
    candidate_rows = row_multiset(BloomFilter(keys_df, "id").candidates(df))
    assert row_multiset(keys_df) <= candidate_rows and candidate_rows.total() < 2_500
    monkeypatch.setattr("tallyhouse.operators.bloom.MAX_BROADCAST_ROWS", 50)
    assert (
        row_multiset(keys_df)
        <= row_multiset(BloomFilter(keys_df, "id").candidates(df))
        <= row_multiset(df)
    )


def test_unchanged_lines_skip_full_comparison(warehouse, monkeypatch):
    original_candidates = BloomFilter.candidates
    candidate_dfs = []

    def spy_candidates(bloom, df):
        candidate_dfs.append(original_candidates(bloom, df))
        return candidate_dfs[-1]

    monkeypatch.setattr(BloomFilter, "candidates", spy_candidates)
    star = StoredStar(warehouse.silver)
    assert sales_differences(star, star).isEmpty()
    assert [df.count() for df in candidate_dfs] == [0, 0]


def test_detects_change_in_any_column_including_value_swapped_with_null(
    spark, warehouse
):
    ones_df = spark.range(1).selectExpr(
        *(f"1 AS {name}" for name in star_schema(FACT).names)
    )
    base_row = conform_to_schema(ones_df, star_schema(FACT)).first().asDict()
    employees_df = spark.range(1).selectExpr("1L AS employee_key", "7L AS employee_id")
    columns = [name for name in star_schema(FACT).names[1:] if name != "line_id"]
    changes = [({}, {name: None}) for name in columns]
    null_swap = (
        {"line_number": 1, "date_key": None},
        {"line_number": None, "date_key": 1},
    )

    def make_star(row_overrides):
        rows = [
            base_row | overrides | {"line_id": n}
            for n, overrides in enumerate(row_overrides)
        ]
        fact_df = spark.createDataFrame(rows, star_schema(FACT))
        return StoredStar(
            OverlayTableSource(
                warehouse.silver, dim_employee=employees_df, **{FACT: fact_df}
            )
        )

    diff_df = sales_differences(*map(make_star, zip(*changes, null_swap, ({}, {}))))
    expected = dict(enumerate([*columns, "line_number,date_key"]))
    assert dict(diff_df.select("line_id", "changed_columns").collect()) == expected
