"""Read and write raw tables as UTF-8 CSV files with headers, grouped into topic directories."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_splits import infer_in_splits, read_in_splits
from tallyhouse.sources.files import read_json_file, get_size_bytes, write_record
from tallyhouse.sources.schemas import raw_schema

# Topic directory for each raw table, in load order: lookup tables first, transactions last.
TOPIC_FOLDERS = {
    "raw_product_categories": "Products",
    "raw_products": "Products",
    "raw_territories": "Reference",
    "raw_employees": "Reference",
    "raw_currencies": "Reference",
    "raw_customers": "Customers",
    "raw_exchange_rates": "Reference",
    "raw_sales_orders": "Sales",
    "raw_sales_order_lines": "Sales",
}

# RFC 4180: embedded quotes are escaped by doubling, and backslashes are literal.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_FILE = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_LABELS_FILE = "_staged.json"


@dataclass(frozen=True)
class CsvFiles:
    """A directory with one ``<topic>/<table>.csv`` file or subdirectory per raw table.

    Attributes:
        infer_types: Whether to infer schemas with an extra scan instead of using the declared ones.
        line_breaks: Whether fields may be multiline. If so, large files that may have string
            columns are first split on record boundaries, which costs a scan and a shuffle.
        compress: Whether to gzip staged files. Reads support both plain and gzipped files.
    """

    spark: SparkSession
    folder: str
    infer_types: bool = False
    line_breaks: bool = True
    compress: bool = False

    def path(self, name: str) -> str:
        """Return the CSV path for the table ``name``."""
        return f"{self.folder}/{TOPIC_FOLDERS[name]}/{name}.csv"

    def read(self, name: str) -> DataFrame:
        """Read the table. Empty fields become null; an invalid header or value fails the read."""
        reader = self.spark.read.options(
            **_DIALECT, mode="FAILFAST", enforceSchema=False
        )
        if self.infer_types:
            if self.line_breaks and self._has_large_file(name):
                return infer_in_splits(self.spark, self.path(name), _DIALECT)
            return reader.csv(
                self.path(name), inferSchema=True, multiLine=self.line_breaks
            )
        schema = raw_schema(name)
        has_string_columns = any(
            field.dataType.typeName() == "string" for field in schema
        )
        multiline = self.line_breaks and has_string_columns
        if multiline and self._has_large_file(name):
            return read_in_splits(self.spark, self.path(name), schema, _DIALECT)
        return reader.csv(self.path(name), schema=schema, multiLine=multiline)

    def labels(self, name: str) -> dict[str, str] | None:
        """Return the staged table's labels, or None if staging has not completed."""
        return read_json_file(self.spark, f"{self.path(name)}/{_LABELS_FILE}")

    def stage(
        self, name: str, df: DataFrame, labels: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the table with ``df``, keeping each file small enough for a single task."""
        writer = df.write.options(
            **_DIALECT,
            **(_GZIP if self.compress else {}),
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        writer.csv(self.path(name), mode="overwrite")
        write_record(
            self.spark, f"{self.path(name)}/{_LABELS_FILE}", dict(labels or {})
        )

    def _has_large_file(self, name: str) -> bool:
        """Return whether any file exceeds Spark's split size, ignoring unsplittable gzip files."""
        max_split_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        if get_size_bytes(self.spark, self.path(name)) <= max_split_bytes:
            return False
        files_df = self.spark.read.format("binaryFile").load(self.path(name))
        uncompressed_df = files_df.where("NOT endswith(path, '.gz')")
        return (
            not uncompressed_df.select("length")
            .where(f"length > {max_split_bytes}")
            .isEmpty()
        )
