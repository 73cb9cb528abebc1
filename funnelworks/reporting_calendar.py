"""The date range that reports cover."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Calendar:
    """Inclusive date range from ``start`` to ``report_date``."""

    start: date
    report_date: date

    def __post_init__(self) -> None:
        if self.report_date < self.start:
            raise ValueError(
                f"report date {self.report_date} is before the calendar's start {self.start}"
            )

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def last_month(self) -> date:
        return self.report_date.replace(day=1)


CALENDAR = Calendar(start=date(2023, 1, 1), report_date=date(2025, 5, 15))

# In two-step loads, rows before this date form the historical load and the rest form the incremental load.
LOAD_CUTOVER = date(2025, 1, 1)
