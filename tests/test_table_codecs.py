"""Test that tables default to zstd compression unless the session configures a codec."""

import uuid

import pytest

from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.store import TableStore


@pytest.mark.parametrize("chosen, codec", [(None, "zstd"), ("snappy", "snappy")])
def test_all_table_types_use_same_compression_codec(spark, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    store = TableStore(session)
    catalog = CatalogStore(session, f"layer_{uuid.uuid4().hex}")
    batch_table = BatchTable(store, "batches")
    source_df = session.range(3)
    store.replace("numbers", source_df)
    catalog.replace("numbers", source_df)
    batch_table.append(1, source_df)
    for stored_df in (
        store.read("numbers"),
        catalog.read("numbers"),
        batch_table.read(),
    ):
        assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {codec}
        assert sorted(stored_df.collect()) == source_df.collect()
