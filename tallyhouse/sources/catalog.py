"""A warehouse layer backed by a database in the Spark catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure_session
from tallyhouse.sources.store import parquet_options

_LABELS_PROPERTY = "tallyhouse.labels"


class CatalogStore:
    """Catalog tables that other applications can query by name, in any format the session supports.

    Labels are set as a table property after the data is written, so a partially written table
    never has the labels of the incomplete run.
    """

    def __init__(
        self, spark: SparkSession, database: str, table_format: str = "parquet"
    ) -> None:
        """Open a store for ``database``, which is created on the first write if missing."""
        self.spark = configure_session(spark)
        self._database = database
        self._format = table_format

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``, regardless of which application wrote it."""
        return self.spark.table(self._qualified(name))

    def labels(self, name: str) -> dict[str, str] | None:
        """Return the table's labels, or None if no write has completed."""
        table = self._qualified(name)
        if not self.spark.catalog.tableExists(table):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        return json.loads(properties.get(_LABELS_PROPERTY, "null"))

    def partitions(self, name: str) -> tuple[list[str], int]:
        """Return the table's partition columns and its partition count from the catalog."""
        table = self._qualified(name)
        columns = [
            c.name for c in self.spark.catalog.listColumns(table) if c.isPartition
        ]
        return columns, (
            self.spark.sql(f"SHOW PARTITIONS {table}").count() if columns else 0
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        labels: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table's data, partitioning and schema."""
        table = self._qualified(name)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._database}")
        writer = rows.write.options(
            overwriteSchema=True, partitionOverwriteMode="static"
        )
        if self._format == "parquet":
            writer = writer.options(**parquet_options(self.spark))
        writer.saveAsTable(table, self._format, "overwrite", list(partition_by) or None)
        labels_json = (
            json.dumps(dict(labels or {})).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_LABELS_PROPERTY}' = '{labels_json}')"
        )

    def _qualified(self, name: str) -> str:
        return f"{self._database}.{name}"
