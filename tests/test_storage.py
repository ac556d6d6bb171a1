"""Test all-or-nothing table commits, CSV loading and intermediates in shared storage."""

import csv
import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Journal
from tallyhouse.sources.schemas import raw_schema
from tallyhouse.sources.scratch import (
    materialize,
    new_scratch_dir,
    temporary_intermediates,
)
from tallyhouse.sources.store import TableStore, IncompleteTableError
from tests.comparison import row_multiset


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture(params=["folder", "parquet", "orc"])
def any_store(request, spark, store):
    if request.param == "folder":
        return store
    database = f"layer_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return CatalogStore(spark, database, request.param)


def inject_failure(df):
    return df.withColumn(
        "id", F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error("x"))
    )


def input_file_paths(df):
    return {Path(urlparse(file).path) for file in df.inputFiles()}


def test_replace_overwrites_rows_partitions_and_schema(spark, any_store):
    assert any_store.labels("t") is None
    any_store.replace(
        "t", spark.sql("SELECT 1 AS id, 'x' AS old, 1999 AS year"), ["year"]
    )
    new_df = spark.sql("SELECT * FROM VALUES (2, 2024L), (3, NULL) AS t (id, year)")
    any_store.replace("t", new_df, ["year"], {"by": "it's a \\ test"})
    assert any_store.read("t").dtypes == new_df.dtypes
    assert row_multiset(any_store.read("t")) == row_multiset(new_df)
    assert any_store.labels("t") == {"by": "it's a \\ test"}


def test_partially_written_table_is_not_marked_complete(spark, any_store):
    any_store.replace("t", spark.range(4), labels={"run": "1"})
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        any_store.replace("t", inject_failure(spark.range(4)), labels={"run": "2"})
    assert any_store.labels("t") is None


def test_empty_partitioned_table_preserves_columns(spark, store):
    with pytest.raises(IncompleteTableError):
        store.read("t")
    store.replace("t", spark.range(0).selectExpr("id", "id AS year"), ["year"])
    assert store.read("t").columns == ["id", "year"]
    assert store.read("t").isEmpty()


def test_batch_append_is_idempotent_and_atomic(spark, store):
    table = BatchTable(store, "t")
    table.append(1, spark.range(2))
    table.append(1, spark.range(50))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(3, inject_failure(spark.range(4)))
    assert row_multiset(table.read()) == row_multiset(spark.range(2))

    table.append(3, spark.range(2, 4))
    assert row_multiset(BatchTable(store, "t").read()) == row_multiset(spark.range(4))
    assert row_multiset(table.before(3, like=spark.range(0))) == row_multiset(
        spark.range(2)
    )
    with pytest.raises(ValueError, match="comes after"):
        table.append(2, spark.range(1))


def test_upsert_rewrites_only_affected_files(spark, store):
    table = BatchTable(store, "t")
    table.replace(0, spark.range(40, numPartitions=4).withColumn("v", F.lit("old")))
    files_before = input_file_paths(table.read())
    table.upsert(1, spark.range(5, 100, 50).withColumn("v", F.lit("new")), "id")
    expected = dict.fromkeys(range(40), "old") | {5: "new", 55: "new"}
    assert sorted(table.read().collect()) == sorted(expected.items())
    files_after = table.read().select(F.input_file_name()).distinct().collect()
    assert (
        len(files_before & {Path(urlparse(file).path) for (file,) in files_after}) == 3
    )
    assert len(Journal(spark, store.path("t/_batches")).read(1)["superseded"]) == 1


def test_commit_records_stay_bounded_and_reads_skip_superseded_directories(
    spark, store
):
    table = BatchTable(store, "t")
    for batch_id in range(8):
        df = spark.range(1, numPartitions=1).selectExpr(
            f"{batch_id // 2} AS id", f"{batch_id} AS v"
        )
        table.upsert(batch_id, df, "id")
    assert sorted(table.read().collect()) == [(0, 1), (1, 3), (2, 5), (3, 7)]
    assert len(input_file_paths(table.read())) == 4
    sizes = [
        file.stat().st_size
        for file in sorted(Path(store.path("t/_batches")).glob("*.json"))
    ]
    assert sizes[-2:] == sizes[2:4]


def test_csv_round_trip_preserves_special_characters(spark, make_exports, tmp_path):
    # Synthetic notes covering CSV parsing edge cases.
    notes = ['a,"b"', '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r", " x ", "\t", "#"]
    notes += ["é😀", "NULL", "\ufeffx", "x" * 50_000, None]
    date_fields = {
        "order_date": date(1499, 1, 1),
        "created_at": datetime(2024, 3, 31, 2, 30, 0, 1),
    }
    orders = [
        {"order_id": n, "notes": text, **date_fields}
        for n, text in enumerate([*notes, ""])
    ]
    source_df = Exports(spark, make_exports(raw_sales_orders=orders)).read(
        "raw_sales_orders"
    )
    csv_files = CsvFiles(spark, str(tmp_path))
    csv_files.stage("raw_sales_orders", source_df)
    expected_df = source_df.withColumn("notes", F.nullif("notes", F.lit("")))
    assert row_multiset(csv_files.read("raw_sales_orders")) == row_multiset(expected_df)
    assert (tmp_path / "Sales" / "raw_sales_orders.csv").is_dir()


def test_external_csv_loads_with_declared_schema(spark, tmp_path):
    header = ",".join(raw_schema("raw_currencies").names)
    text = f'\ufeff{header}\r\nEUR,"Euro, the",€,False,2,2022-01-01T08:00:00\r\n'
    (tmp_path / "Reference").mkdir()
    (tmp_path / "Reference" / "raw_currencies.csv").write_bytes(text.encode())
    rows = CsvFiles(spark, str(tmp_path)).read("raw_currencies").collect()
    assert rows == [("EUR", "Euro, the", "€", False, 2, datetime(2022, 1, 1, 8))]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_with_single_line_records_is_split_into_partitions(
    cluster_like, tmp_path, line_breaks
):
    header = ",".join(raw_schema("raw_territories").names)
    records = (f'{n},"North, {n}",,,,' for n in range(1000))
    (tmp_path / "Reference").mkdir()
    (tmp_path / "Reference" / "raw_territories.csv").write_text(
        "\n".join([header, *records])
    )
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    df = CsvFiles(cluster_like, str(tmp_path), line_breaks=line_breaks).read(
        "raw_territories"
    )
    assert sorted(row.territory_id for row in df.collect()) == list(range(1000))
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_multiline_records_is_split_into_partitions(
    cluster_like, tmp_path, line_end
):
    # Synthetic names: one spans several input splits and another looks like a CSV record.
    names = ["a\nb", '"\n"', "\n\n", 'x\r\n7,"y",,,,\n', "\r", " é\\", None]
    rows = [
        (n, 'long "\n' * 3000 if n == 500 else names[n % 7], *[None] * 4)
        for n in range(1000)
    ]
    (tmp_path / "Reference").mkdir()
    path = tmp_path / "Reference" / "raw_territories.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        header = raw_schema("raw_territories").names
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([header, *rows, []])
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    csv_files = CsvFiles(cluster_like, str(tmp_path))
    loaded_rows = (
        csv_files.read("raw_territories").select("*", F.spark_partition_id()).collect()
    )
    assert sorted(row[:-1] for row in loaded_rows) == rows
    assert len({row[-1] for row in loaded_rows}) > 3

    path.write_bytes(path.read_bytes().replace(b"territory_name", b"name"))
    with pytest.raises(Exception, match="header"):
        csv_files.read("raw_territories").collect()


def test_csv_schema_can_be_inferred_and_header_mismatch_fails(spark, tmp_path):
    (tmp_path / "Reference").mkdir()
    (tmp_path / "Reference" / "raw_territories.csv").write_text(
        "id,opened\n7,2024-01-31\n"
    )
    inferred_df = CsvFiles(spark, str(tmp_path), infer_types=True).read(
        "raw_territories"
    )
    assert inferred_df.dtypes == [("id", "int"), ("opened", "date")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvFiles(spark, str(tmp_path)).read("raw_territories").collect()


def test_split_and_unsplit_reads_yield_same_schema_and_rows(
    spark, cluster_like, tmp_path
):
    # Synthetic records. Only the last one widens the inferred id to bigint and amount to double.
    notes = ["7", 'x\n1,"2",3,4\n', "a\nb", None]
    rows = [
        (n, notes[n % 4], n, "2024-01-31", "2024-01-31 08:00:00.5", True)
        for n in range(999)
    ]
    rows.append((2**40, None, 0.5, None, None, None))
    (tmp_path / "Reference").mkdir()
    with (tmp_path / "Reference" / "raw_territories.csv").open("w", newline="") as file:
        header = ("id", "sales note", "amount", "day", "moment", "flag")
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    unsplit_df, split_df = (
        CsvFiles(session, str(tmp_path), infer_types=True).read("raw_territories")
        for session in (spark, cluster_like)
    )
    expected_types = ["bigint", "string", "double", "date", "timestamp", "boolean"]
    assert split_df.dtypes == unsplit_df.dtypes == list(zip(header, expected_types))
    assert row_multiset(split_df) == row_multiset(unsplit_df)
    assert split_df.rdd.getNumPartitions() > unsplit_df.rdd.getNumPartitions() == 1


def test_intermediates_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = input_file_paths(materialize(spark.range(3)))
    assert files and all(file.is_relative_to(checkpoint_dir) for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_cleanup_removes_only_intermediates_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with temporary_intermediates():
        (thread_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        temp_files = input_file_paths(thread_df) | input_file_paths(
            materialize(spark.range(3))
        )
    assert not any(file.exists() for file in temp_files)
    assert existing_df.count() == 3
