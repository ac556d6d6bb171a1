"""Configuration for a warehouse run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class RunSettings:
    """Date parameters for a run. Jobs never read the system clock, so runs are reproducible.

    Attributes:
        as_of: Reference date for tenure and recency calculations.
        report_years: Years to compare in reports, in ascending order.
        calendar_start: First day of ``dim_date``. Earlier sales get no date key.
        calendar_end: Last day of ``dim_date``. Later sales get no date key.
        run_at: Timestamp recorded on every table the run writes.
    """

    as_of: date = date(2025, 1, 1)
    report_years: tuple[int, ...] = (2022, 2023, 2024)
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    run_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        if not self.report_years or list(self.report_years) != sorted(
            set(self.report_years)
        ):
            raise ValueError(
                f"report_years must be ascending years, got {self.report_years}"
            )
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start lies after calendar_end")

    @classmethod
    def covering(cls, report_years: Sequence[int], as_of: date) -> RunSettings:
        """Create settings, extending the calendar to cover ``report_years`` and ``as_of``."""
        years = (
            *report_years,
            as_of.year,
            cls.calendar_start.year,
            cls.calendar_end.year,
        )
        return cls(
            as_of, tuple(report_years), date(min(years), 1, 1), date(max(years), 12, 31)
        )

    @property
    def report_start(self) -> date:
        """First day of the first report year."""
        return date(self.report_years[0], 1, 1)

    @property
    def report_end(self) -> date:
        """Last day of the last report year."""
        return date(self.report_years[-1], 12, 31)

    def to_record(self) -> dict:
        """Serialize the settings to a JSON-compatible dict."""
        return {
            "as_of": self.as_of.isoformat(),
            "report_years": list(self.report_years),
            "calendar_start": self.calendar_start.isoformat(),
            "calendar_end": self.calendar_end.isoformat(),
            "run_at": self.run_at.isoformat(),
        }

    @classmethod
    def from_record(cls, record: dict) -> RunSettings:
        """Deserialize settings from a dict produced by :meth:`to_record`."""
        return cls(
            as_of=date.fromisoformat(record["as_of"]),
            report_years=tuple(record["report_years"]),
            calendar_start=date.fromisoformat(record["calendar_start"]),
            calendar_end=date.fromisoformat(record["calendar_end"]),
            run_at=datetime.fromisoformat(record["run_at"]),
        )
