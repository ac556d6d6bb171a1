"""Full warehouse refresh, from the CSV files to the marts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df, union_all
from tallyhouse.functions.money import sum_stored
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.plans.bronze import load_bronze, stage_files
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.silver import build_silver
from tallyhouse.plans.warehouse import LAYERS, Run, Warehouse
from tallyhouse.quality.findings import Findings
from tallyhouse.settings import RunSettings
from tallyhouse.sources.csv_files import TOPIC_FOLDERS
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.store import Store
from tallyhouse.star.schemas import FACT, STAR_TABLES

_REVENUE_COLUMNS = {FACT: "extended_price_usd"} | dict.fromkeys(
    MART_TABLES, "total_revenue_usd"
)


def refresh(
    spark: SparkSession,
    root: str,
    as_of: date = RunSettings.as_of,
    report_years: Sequence[int] = RunSettings.report_years,
    source_dir: str | None = None,
    layers: Sequence[str] = LAYERS,
    strict: bool = False,
    namespaces: Sequence[str] | None = None,
) -> list[Findings]:
    """Rebuild the ``layers`` of the warehouse under ``root`` and return each layer's findings.

    CSV files are read from ``<root>/files``. If ``source_dir`` is given, they are first overwritten
    with the data from its Parquet exports. If ``namespaces`` is given (one per layer), the tables
    are registered in the catalog for this and subsequent runs.
    """
    warehouse = Warehouse(spark, root, namespaces)
    run = warehouse.start_run(
        RunSettings.covering(report_years, as_of), layers, source_dir
    )
    return build_layers(warehouse, run, strict)


def resume(spark: SparkSession, root: str, strict: bool = False) -> list[Findings]:
    """Resume the last refresh under ``root``, skipping the tables it already completed."""
    warehouse = Warehouse(spark, root)
    return build_layers(warehouse, warehouse.resume_run(), strict)


def build_layers(
    warehouse: Warehouse, run: Run, strict: bool = False
) -> list[Findings]:
    """Stage the run's files and build each of its layers from the previous layer's stored output.

    With ``strict``, a warning in one layer aborts the run before the next layer is modified.
    """
    if run.source_dir:
        stage_files(Exports(warehouse.spark, run.source_dir), warehouse.files, run)
    steps = {
        "bronze": (load_bronze, warehouse.files, warehouse.bronze),
        "silver": (build_silver, warehouse.bronze, warehouse.silver),
        "gold": (build_gold, warehouse.silver, warehouse.gold),
    }
    results = []
    for build, source, target in (
        steps[layer] for layer in LAYERS if layer in run.layers
    ):
        findings = build(source, target, run)
        warehouse.keep_findings(run, findings)
        if strict:
            findings.raise_on_warning()
        results.append(findings)
    return results


def table_states(warehouse: Warehouse, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Return the run ID and attempt that completed each table, or nulls if no run has."""
    states = []
    for layer, store, name in _tables(warehouse, layers):
        state = {"layer": layer, "table_name": name}
        if "run_id" in (labels := store.labels(name) or {}):
            state |= {
                "run_id": labels["run_id"],
                "built_in_attempt": int(labels["attempt"]),
            }
        states.append(state)
    schema = "layer string, table_name string, run_id string, built_in_attempt bigint"
    return create_literal_df(warehouse.spark, states, schema)


def table_inventory(warehouse: Warehouse, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Return each table's row and column counts, plus revenue for the fact table and the marts."""
    return union_all(
        _compute_table_stats(layer, name, store.read(name))
        for layer, store, name in _tables(warehouse, layers)
    )


def catalog_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the :func:`table_inventory` with partition columns and counts from the catalog."""
    partitions = []
    for _, store, name in _tables(warehouse, LAYERS):
        columns, count = store.partitions(name)
        column = ",".join(columns) or None
        partitions.append(
            {"name": name, "partition_column": column, "partition_count": count}
        )
    columns = "name string, partition_column string, partition_count bigint"
    inventory_df = table_inventory(warehouse)
    partitions_df = create_literal_df(warehouse.spark, partitions, columns)
    *base_cols, revenue_col = inventory_df.columns
    joined_df = inventory_df.join(partitions_df, F.col("table_name") == F.col("name"))
    return joined_df.select(
        *base_cols, "partition_column", "partition_count", revenue_col
    )


def _tables(
    warehouse: Warehouse, layers: Sequence[str]
) -> Iterator[tuple[str, Store, str]]:
    tables_by_layer = {
        "bronze": (warehouse.bronze, TOPIC_FOLDERS),
        "silver": (warehouse.silver, STAR_TABLES),
        "gold": (warehouse.gold, MART_TABLES),
    }
    for layer in layers:
        store, names = tables_by_layer[layer]
        yield from ((layer, store, name) for name in names)


def _compute_table_stats(layer: str, name: str, table: DataFrame) -> DataFrame:
    revenue_col = _REVENUE_COLUMNS.get(name)
    revenue = sum_stored(F.col(revenue_col)) if revenue_col else F.lit(None)
    return table.agg(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.columns)).cast("bigint").alias("column_count"),
        revenue.cast("double").alias("revenue_usd"),
    )
