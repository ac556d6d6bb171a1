"""Results of the data-quality checks that run at the end of each layer's build."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.functions.frames import create_literal_df, present
from tallyhouse.session import run_concurrently

OK, WARN = "OK", "WARN"

_logger = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when a check produces a warning and the caller treats warnings as errors."""


@dataclass
class Findings:
    """Named check results for one layer. Warnings are logged and recorded but do not fail the run.

    Attributes:
        checks: A snapshot of each check's result, unaffected by overwriting the checked tables.
        rows: The same results as JSON-serializable values.
    """

    layer: str
    checks: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, list[dict]] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)

    def add(self, **checks: DataFrame) -> None:
        """Run ``checks`` concurrently, then log and record their results.

        Results are collected to the driver, so each must be small.
        """
        check_dfs = [present(check) for check in checks.values()]
        spark = check_dfs[0].sparkSession
        results = run_concurrently(spark, [df.collect for df in check_dfs])
        for name, df, result in zip(checks, check_dfs, results):
            self.rows[name] = [row.asDict() for row in result]
            self.checks[name] = create_literal_df(spark, self.rows[name], df.schema)
            for row in self.rows[name]:
                self._log(
                    f"{self.layer} {name}: {row}", is_warning=row.get("status") == WARN
                )

    def raise_on_warning(self) -> None:
        """Raise :class:`QualityError` if any check produced a warning."""
        if self.warnings:
            raise QualityError("\n".join(self.warnings))

    def _log(self, message: str, is_warning: bool) -> None:
        _logger.log(logging.WARNING if is_warning else logging.INFO, message)
        if is_warning:
            self.warnings.append(message)
