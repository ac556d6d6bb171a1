"""Tests for the command-line interface."""

import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.datasets import discover_datasets
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.store import TableStore


def test_list_describes_every_dataset(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in discover_datasets())


def test_run_writes_tables_to_given_root(spark, firm_dir, tmp_path):
    assert main(["run", "dim_currency", firm_dir, "--root", str(tmp_path)]) == 0
    assert TableStore(spark, str(tmp_path)).read("dim_currency").count() == 4
    assert main(["run", "metric_kpis", firm_dir, "--root", str(tmp_path)]) == 2


def test_ask_in_subprocess_parses_filters_by_column_type(spark, warehouse, tmp_path):
    output_path = str(tmp_path / "answer")
    args = [
        "ask",
        warehouse.root,
        "--measures",
        "total_orders",
        "--by",
        "dim_date.year",
    ]
    for filter_expr in (
        "dim_customer.postal_code=01234",
        "dim_customer.is_domestic=true",
        "shipped_date.full_date=2022-02-05",
        "shipped_date.full_date=",
    ):
        args += ["--where", filter_expr]
    command = [sys.executable, "-m", "tallyhouse", *args, "--output", output_path]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=300)
    assert spark.read.parquet(output_path).collect() == [(2022, 2)]


def test_user_errors_are_reported_without_traceback(warehouse, tmp_path, capsys):
    assert main(["ask", warehouse.root, "--measures", "revenu"]) == 2
    assert "unknown measure 'revenu'" in capsys.readouterr().err
    assert main(["report", str(tmp_path), "overview"]) == 2
    assert "no finished table" in capsys.readouterr().err


def test_status_lists_finished_and_unfinished_tables(warehouse, tmp_path, capsys):
    assert main(["status", warehouse.root, "--measure"]) == 0
    assert capsys.readouterr().out.count("2107.0") == 7
    assert main(["status", str(tmp_path)]) == 0
    assert capsys.readouterr().out.count("NULL") == 2 * 23


def test_report_shows_each_visual(warehouse, capsys):
    assert (
        main(["report", warehouse.root, "products", "--where", "dim_date.year=2022"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "products top_products" in stdout
        and "Lathe" in stdout
        and "Manual" not in stdout
    )


def test_sum_aggregates_single_mart(spark, warehouse, tmp_path):
    args = [
        "sum",
        warehouse.root,
        "gold_sales_by_month",
        "--measures",
        "total_revenue_usd",
    ]
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                *args,
                "--by",
                "quarter_name",
                "--where",
                "year=2023",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).collect() == [("Q2 2023", 600.0)]


def test_strict_refresh_exits_nonzero_on_warnings(spark, warehouse, tmp_path, capsys):
    root = str(shutil.copytree(warehouse.root, tmp_path / "copy"))
    assert (
        main(
            ["refresh", root, "--layers", "gold", "--years", "2023", "2024", "--strict"]
        )
        == 1
    )
    assert "gold_sales_by_month" in capsys.readouterr().err
    columns = Warehouse(spark, root).gold.read("gold_sales_by_territory").columns
    assert "yoy_growth_2023_2024" in columns and "revenue_2022_usd" not in columns

    assert main(["resume", root]) == 0
    assert "gold month_coverage" in capsys.readouterr().out
