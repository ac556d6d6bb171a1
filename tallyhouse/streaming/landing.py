"""Landing zone directories for raw exports, read as streaming file sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.incremental.arrivals import split_by_arrival
from tallyhouse.sources.exports import TableSource
from tallyhouse.sources.files import Journal
from tallyhouse.sources.schemas import raw_schema


class LandingZone:
    """A landing zone for exported Parquet files, with one directory per raw table."""

    def __init__(
        self, spark: SparkSession, root: str, batch_bytes: int = 256 << 30
    ) -> None:
        """``batch_bytes`` is the approximate maximum input size of each micro-batch."""
        self._spark = spark
        self._folder = root
        self._batch_bytes = batch_bytes

    def stream(self, table: str) -> DataFrame:
        """Read existing and future files for ``table`` as a stream, using its declared schema."""
        reader = self._spark.readStream.option("maxBytesPerTrigger", self._batch_bytes)
        return reader.schema(raw_schema(table)).parquet(
            self._path(table), recursiveFileLookup=True
        )

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the landing directory for ``table``."""
        df.write.mode("append").parquet(self._path(table))

    def backfill(
        self,
        exports: TableSource,
        tables: Sequence[str],
        start_query: Callable[..., StreamingQuery],
        num_batches: int = 3,
    ) -> None:
        """Replay full exports through a streaming job in evenly sized batches, oldest first.

        ``start_query`` takes one stream per table. It is called after each batch is written,
        resumes from the job's checkpoint, and stops once caught up. Rerunning a backfill skips
        completed batches and overwrites a partially written one.
        """
        log = Journal(self._spark, f"{self._folder}/_backfill")
        if log.read(0) is None:
            log.write(
                0,
                {
                    "cutoffs": _compute_batch_cutoffs(
                        exports.read(tables[0]), num_batches
                    )
                },
            )
        cutoffs = [datetime.fromisoformat(cutoff) for cutoff in log.read(0)["cutoffs"]]
        batches_by_table = (
            split_by_arrival(exports.read(table), cutoffs) for table in tables
        )
        for batch_number, batch_dfs in enumerate(zip(*batches_by_table), start=1):
            if log.read(batch_number) is None:
                for table, df in zip(tables, batch_dfs):
                    df.write.parquet(
                        f"{self._path(table)}/instalment-{batch_number}", "overwrite"
                    )
                log.write(batch_number, {})
            elif batch_number <= len(cutoffs):
                # The job must not read the directory while a later batch may be partially written.
                continue
            start_query(*map(self.stream, tables)).awaitTermination()

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}"


def _compute_batch_cutoffs(df: DataFrame, num_batches: int) -> list[str]:
    percentiles = [n / num_batches for n in range(1, num_batches + 1)]
    ((cutoffs,),) = df.agg(
        F.percentile_approx("created_at", percentiles, accuracy=100)
    ).collect()
    return [cutoff.isoformat() for cutoff in cutoffs[:-1]] if cutoffs else []
