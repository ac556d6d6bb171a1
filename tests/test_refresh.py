"""Test warehouse refreshes: quality findings, reruns and resuming interrupted runs."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.functions.frames import present
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.plans.refresh import catalog_inventory, table_inventory, refresh, resume
from tallyhouse.plans.silver import store_star
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.findings import QualityError
from tallyhouse.settings import RunSettings
from tallyhouse.sources import store
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.store import TableStore
from tallyhouse.star.schemas import FACT, STAR_TABLES
from tests.comparison import row_multiset, rows_by_key, collect_as_map
from tests.exports import read_export


@pytest.fixture
def copy(spark, warehouse, tmp_path):
    """Return a copy of the refreshed warehouse that a test can safely modify."""
    return Warehouse(spark, str(shutil.copytree(warehouse.root, tmp_path / "copy")))


def contents(layer, table_names):
    return {name: row_multiset(present(layer.read(name))) for name in table_names}


def data_files(layer, table_names):
    return {
        file
        for name in table_names
        for file in Path(layer.path(name)).rglob("*.parquet")
    }


def test_every_layer_reports_quality_findings(refreshed):
    bronze, silver, gold = (findings.checks for findings in refreshed[1])
    stats = rows_by_key(bronze["tables"], "table_name")["raw_sales_order_lines"]
    assert (stats.load_order, stats.folder, stats.row_count, stats.status) == (
        9,
        "Sales",
        14,
        "OK",
    )
    assert (
        collect_as_map(silver["sources"], "table_name", "row_count")["raw_sales_orders"]
        == 11
    )
    assert rows_by_key(silver["tables"], "table_name")[FACT] == (
        FACT,
        8,
        13,
        13,
        1,
        13,
        None,
        "OK",
    )
    assert silver["segment_thresholds"].collect() == [(500.0, 2000.0)]
    assert dict(silver["segment_sizes"].collect()) == {
        "Mid-Market": 3,
        "SMB": 3,
        None: 1,
    }
    assert (
        collect_as_map(silver["null_foreign_keys"], "fk_column", "null_count")[
            "date_key"
        ]
        == 2
    )
    assert silver["margin_distribution"].first().value_count == 13
    assert (
        collect_as_map(gold["month_coverage"], "year_month", "coverage")["2022-02"]
        == "missing"
    )


def test_findings_are_persisted_in_warehouse(warehouse):
    records = [
        warehouse.findings.read(record_id) for record_id in warehouse.findings.numbers()
    ]
    assert [record["layer"] for record in records] == ["bronze", "silver", "gold"]
    assert records[1]["checks"]["segment_thresholds"] == [
        {"p60_usd": 500.0, "p90_usd": 2000.0}
    ]


def test_inferred_raw_schemas_produce_same_fact_table(spark, warehouse):
    inferred = CsvFiles(spark, warehouse.files.folder, infer_types=True)
    silver = TableStore(spark)
    assert (
        dict(inferred.read("raw_sales_order_lines").dtypes)["extended_price"]
        == "double"
    )
    store_star(inferred, silver)
    assert contents(silver, [FACT]) == contents(warehouse.silver, [FACT])


def test_revenue_reconciles_across_fact_table_and_marts(warehouse):
    tables = rows_by_key(table_inventory(warehouse), "table_name")
    assert len(tables) == 9 + 8 + 6
    assert {tables[name].revenue_usd for name in (FACT, *MART_TABLES)} == {2107.0}


def test_tables_from_same_run_share_audit_timestamp(warehouse):
    audit_dfs = [
        warehouse.gold.read(name).select("refreshed_at") for name in MART_TABLES
    ]
    audit_dfs.append(
        warehouse.silver.read("dim_customer").select("dw_created_at", "dw_updated_at")
    )
    assert (
        len(
            {timestamp for df in audit_dfs for row in df.collect() for timestamp in row}
        )
        == 1
    )


def test_strict_mode_fails_before_writing_next_layer(spark, copy):
    files_before = data_files(copy.silver, STAR_TABLES)
    with pytest.raises(QualityError, match="raw_sales_orders"):
        refresh(spark, copy.root, strict=True)
    assert data_files(copy.silver, STAR_TABLES) == files_before


def test_resume_skips_completed_tables_and_matches_uninterrupted_run(
    spark, warehouse, copy
):
    original_write_record = store.write_record
    dimensions = STAR_TABLES[:-1]

    def fail_on_fact_commit(spark, path, record):
        if FACT in path:
            raise InterruptedError
        original_write_record(spark, path, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write_record", fail_on_fact_commit)
        refresh(spark, copy.root, layers=["silver", "gold"])
    dim_files = data_files(copy.silver, dimensions)
    stale_files = data_files(copy.gold, MART_TABLES)
    assert data_files(copy.silver, [FACT]) and copy.silver.labels(FACT) is None

    silver_findings, _ = resume(spark, copy.root)
    assert data_files(copy.silver, dimensions) == dim_files
    assert not data_files(copy.gold, MART_TABLES) & stale_files
    assert [copy.silver.labels(name)["attempt"] for name in STAR_TABLES] == [
        "1"
    ] * 7 + ["2"]
    assert silver_findings.checks["segment_thresholds"].collect() == [(500.0, 2000.0)]
    assert contents(copy.silver, STAR_TABLES) == contents(warehouse.silver, STAR_TABLES)
    assert contents(copy.gold, MART_TABLES) == contents(warehouse.gold, MART_TABLES)


def test_resume_raises_without_previous_run(spark, tmp_path):
    with pytest.raises(ValueError, match="no refresh"):
        resume(spark, str(tmp_path))


def test_resume_after_staging_failure_loads_new_data(spark, copy, scrambled_dir):
    original_stage = CsvFiles.stage
    lines_table = "raw_sales_order_lines"

    def fail_on_order_lines(csv_files, name, *args):
        if name == lines_table:
            raise InterruptedError
        original_stage(csv_files, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvFiles, "stage", fail_on_order_lines)
        refresh(spark, copy.root, source_dir=scrambled_dir, layers=["bronze"])
    resume(spark, copy.root)
    assert copy.bronze.read(lines_table).count() == len(
        read_export(scrambled_dir, lines_table)
    )
    assert [
        copy.files.labels(name)["attempt"] for name in ("raw_products", lines_table)
    ] == ["1", "2"]


def test_refresh_writes_layers_to_catalog_namespaces(spark, warehouse, copy):
    stale_df = spark.sql("SELECT 'x' AS left_over, 1999L AS year")
    CatalogStore(spark, "silver").replace(FACT, stale_df, ["year"])
    refresh(spark, copy.root, namespaces=["bronze", "silver", "gold"])
    reopened = Warehouse(spark, copy.root)
    assert contents(reopened.gold, MART_TABLES) == contents(warehouse.gold, MART_TABLES)
    assert spark.sql("SHOW PARTITIONS silver.fact_sales").count() == 5
    tables = rows_by_key(catalog_inventory(reopened), "table_name")
    assert tables[FACT] == ("silver", FACT, 13, 25, "year", 5, 2107.0)
    assert tables["raw_customers"] == ("bronze", "raw_customers", 7, 19, None, 0, None)


def test_settings_round_trip_and_extend_calendar_range():
    settings = RunSettings.covering([2019, 2020], as_of=date(2027, 3, 1))
    assert settings.calendar_start == date(2019, 1, 1)
    assert settings.calendar_end == date(2027, 12, 31)
    assert RunSettings.from_record(settings.to_record()) == settings
    with pytest.raises(ValueError, match="ascending"):
        RunSettings(report_years=(2024, 2023))
