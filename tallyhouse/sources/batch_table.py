"""A table updated in numbered batches with atomic, idempotent commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import KeySet
from tallyhouse.sources.files import Journal, count_files
from tallyhouse.sources.store import TableStore, IncompleteTableError, parquet_options

_FILE_COLUMN = "_file"


class BatchTable:
    """A Parquet table that supports batch appends, overwrites and upserts.

    Each batch writes to its own directory, then adds a commit record listing the files it
    supersedes. Readers see the previous snapshot until that record exists, so a failure never
    exposes a partial write. Committed batches are skipped, so a restart creates no duplicates.
    Superseded files are retained for readers that are still using them.

    Assumes a single writer per table and increasing batch IDs.
    """

    def __init__(self, store: TableStore, name: str) -> None:
        self._spark = store.spark
        self._folder = store.path(name)
        self._journal = Journal(store.spark, f"{self._folder}/_batches")
        self._records: dict[int, dict] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._journal.numbers()

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return self._journal.read(batch_id) is not None

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch."""
        committed_ids = self.batches()
        if not committed_ids:
            raise IncompleteTableError(f"no finished batch at {self._folder}")
        return committed_ids[-1]

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self.after(self.last_batch())

    def after(self, batch_id: int) -> DataFrame:
        """Read the snapshot as of the committed batch ``batch_id``."""
        return self._live_rows(self._records_before(batch_id + 1)).drop(_FILE_COLUMN)

    def before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read the snapshot preceding ``batch_id``.

        If there is no earlier batch, return an empty DataFrame with the schema of ``like``.
        """
        commits = self._records_before(batch_id)
        return self._live_rows(commits).drop(_FILE_COLUMN) if commits else like.limit(0)

    def labels_before(self, batch_id: int) -> dict[int, dict]:
        """Return the labels of each batch before ``batch_id``, keyed by batch ID."""
        return {
            n: commit["labels"] for n, commit in self._records_before(batch_id).items()
        }

    def written_by(self, *batch_ids: int) -> DataFrame:
        """Read the rows written by one or more committed batches."""
        return self._load(self._journal.read(max(batch_ids)), batch_ids).drop(
            _FILE_COLUMN
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(batch_id, df, replaces_all=True)

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        labels: Mapping[str, object] | None = None,
    ) -> None:
        """Append ``df`` to the table, storing any ``labels`` for use by later batches."""
        self._commit(batch_id, df, partition_by, labels)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        key: str,
        partition_by: Sequence[str] = (),
        labels: Mapping[str, object] | None = None,
    ) -> None:
        """Like :meth:`append`, but replace existing rows that match on the integer column ``key``.

        Only files containing a matching row are superseded and rewritten. ``df`` is evaluated
        multiple times.
        """
        commits = self._records_before(batch_id)
        if not commits or self.has(batch_id):
            self.append(batch_id, df, partition_by, labels)
            return
        existing_df = self._live_rows(commits)
        keys = KeySet.of(df, key)
        matched_files = [
            file
            for (file,) in keys.matching(existing_df)
            .select(_FILE_COLUMN)
            .distinct()
            .collect()
        ]
        unchanged_df = keys.others(
            existing_df.where(_file_predicate(matched_files))
        ).drop(_FILE_COLUMN)
        merged_df = df.select(*unchanged_df.columns).union(unchanged_df)
        self._commit(
            batch_id, merged_df, partition_by, labels, superseded=matched_files
        )

    def _commit(
        self,
        batch_id: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        labels: Mapping[str, object] | None = None,
        superseded: Sequence[str] = (),
        replaces_all: bool = False,
    ) -> None:
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} comes after batch {committed_ids[-1]} at {self._folder}"
            )
        batch_dir = self._folder_of(batch_id)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.options(**parquet_options(self._spark))
        writer.partitionBy(*partition_by).parquet(batch_dir)
        commit = {
            "schema": df.schema.jsonValue(),
            "files": count_files(
                self._spark, f"{batch_dir}/{'*/' * len(partition_by)}*.parquet"
            ),
            "superseded": list(superseded),
            "replaces_all": replaces_all,
            "labels": dict(labels or {}),
        }
        self._journal.write(batch_id, commit)

    def _records_before(self, batch_id: int) -> dict[int, dict]:
        """Return earlier commit records in order. Records are immutable, so they are cached."""
        earlier_ids = [n for n in self.batches() if n < batch_id]
        self._records |= {
            n: self._journal.read(n) for n in earlier_ids if n not in self._records
        }
        return {n: self._records[n] for n in earlier_ids}

    def _live_rows(self, commits: Mapping[int, dict]) -> DataFrame:
        """Read the snapshot defined by ``commits`` without listing fully superseded directories."""
        superseded: dict[int, list[str]] = {}
        for batch_id, commit in commits.items():
            if commit["replaces_all"]:
                superseded.clear()
            for file in commit["superseded"]:
                superseded[int(file.partition("/")[0])].append(file)
            superseded[batch_id] = []
        active_ids = [
            n
            for n, files in superseded.items()
            if len(files) < max(commits[n]["files"], 1)
        ]
        df = self._load(commits[max(commits)], active_ids)
        return df.where(
            ~_file_predicate([file for n in active_ids for file in superseded[n]])
        )

    def _load(self, commit: dict, batch_ids: Sequence[int]) -> DataFrame:
        """Read the batch directories, adding each row's source file as ``<batch_id>/<path>``."""
        schema = StructType.fromJson(commit["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        file_col = F.substring_index("_metadata.file_path", "/batch=", -1).alias(
            _FILE_COLUMN
        )
        return reader.parquet(*map(self._folder_of, batch_ids)).select(
            *schema.names, file_col
        )

    def _folder_of(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"


class BatchedStore(TableStore):
    """A table store that can also read a :class:`BatchTable`."""

    def read(self, name: str) -> DataFrame:
        """Read a committed table, or the latest snapshot if it is a batch table."""
        table = BatchTable(self, name)
        return table.read() if table.batches() else super().read(name)


def _file_predicate(files: Sequence[str]) -> Column:
    """Build a source file predicate that lets Spark prune files before opening them."""
    return F.col(_FILE_COLUMN).isin(*files) if files else F.lit(False)
