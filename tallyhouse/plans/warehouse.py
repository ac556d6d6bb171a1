"""Warehouse storage layout and refresh run tracking."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tallyhouse.quality.findings import Findings
from tallyhouse.settings import RunSettings
from tallyhouse.sources.batch_table import BatchedStore
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.files import Journal
from tallyhouse.sources.scratch import new_scratch_dir
from tallyhouse.sources.store import Store

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Run:
    """A single attempt of a refresh run. Attempts of the same run differ only in ``attempt``.

    Attributes:
        source_dir: Optional export directory to stage the CSV files from before the refresh.
    """

    settings: RunSettings = field(default_factory=RunSettings)
    layers: tuple[str, ...] = LAYERS
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attempt: int = 1
    source_dir: str | None = None

    @property
    def labels(self) -> dict[str, str]:
        """Labels applied to each table that this attempt completes."""
        return {"run_id": self.run_id, "attempt": str(self.attempt)}

    def unfinished(self, store: Store | CsvFiles, tables: Iterable[str]) -> list[str]:
        """Return the ``tables`` not yet completed by any attempt of this run."""
        return [
            name
            for name in tables
            if (store.labels(name) or {}).get("run_id") != self.run_id
        ]


class Warehouse:
    """The staged CSV files, the bronze, silver and gold layers, and their run history.

    Everything is stored under one root directory, except for layers configured as namespaces in
    the session catalog.

    Attributes:
        findings: Journal with one JSON record of check results per layer build.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        namespaces: Sequence[str] | None = None,
    ) -> None:
        """Open the warehouse at ``root``, which defaults to a new scratch directory.

        ``namespaces`` lists one catalog namespace per layer, or is empty for path-based storage.
        It defaults to the layer locations used by the last run.
        """
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "warehouse")
        self.files = CsvFiles(spark, f"{self.root}/files", compress=True)
        self.findings = Journal(spark, f"{self.root}/findings")
        self._attempts = Journal(spark, f"{self.root}/_attempts")
        if namespaces is None:
            namespaces = (self._attempts.last() or {}).get("namespaces", ())
        if namespaces and len(namespaces) != len(LAYERS):
            raise ValueError(
                f"give one namespace for each of {LAYERS}, got {namespaces}"
            )
        self._namespaces = list(namespaces)
        catalog_stores = [CatalogStore(spark, namespace) for namespace in namespaces]
        path_stores = [BatchedStore(spark, f"{self.root}/{layer}") for layer in LAYERS]
        self.bronze, self.silver, self.gold = catalog_stores or path_stores

    def start_run(
        self,
        settings: RunSettings | None = None,
        layers: Sequence[str] = LAYERS,
        source_dir: str | None = None,
    ) -> Run:
        """Start a full refresh of every table in ``layers``."""
        if not set(layers) <= set(LAYERS):
            raise ValueError(f"layers must be among {LAYERS}, got {layers}")
        return self._record(
            Run(settings or RunSettings(), tuple(layers), source_dir=source_dir)
        )

    def last_run(self) -> Run | None:
        """Return the latest run attempt, or None if no run has been started."""
        record = self._attempts.last()
        if record is None:
            return None
        settings = RunSettings.from_record(record["settings"])
        layers = tuple(record["layers"])
        return Run(
            settings,
            layers,
            record["run_id"],
            record["attempt"],
            record.get("source_dir"),
        )

    def resume_run(self) -> Run:
        """Resume the last run with the same settings, keeping its completed tables."""
        previous_run = self.last_run()
        if previous_run is None:
            raise ValueError(f"no refresh has been started under {self.root}")
        return self._record(replace(previous_run, attempt=previous_run.attempt + 1))

    def keep_findings(self, run: Run, findings: Findings) -> None:
        """Save one layer's check results for ``run``."""
        self.findings.append(
            {**run.labels, "layer": findings.layer, "checks": findings.rows}
        )

    def _record(self, run: Run) -> Run:
        settings = run.settings.to_record()
        self._attempts.append(
            {**vars(run), "settings": settings, "namespaces": self._namespaces}
        )
        return run
