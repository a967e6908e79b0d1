"""Date parameters for a report run."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

PROGRAMME_START = date(2024, 1, 1)
_FAR_FUTURE = date(9999, 1, 1)


@dataclass(frozen=True)
class ReportDates:
    """Date bounds for a report run. All bounds are inclusive calendar days.

    Attributes:
        start: First day of enrolment and follow-up. Baseline tests are strictly before this date.
        cutoff: Last day on which an index form or a cohort enrolment counts.
        monitoring: Last day of follow-up: allocations, offers, tests and failed visits.
        as_of: Reference date for calculating ages, and therefore eligibility.
    """

    start: date
    cutoff: date
    monitoring: date
    as_of: date

    def __str__(self) -> str:
        return " ".join(f"{name}={day}" for name, day in asdict(self).items())

    @classmethod
    def parse(cls, text: str) -> ReportDates:
        """Parse the string representation produced by `__str__`."""
        return cls(
            *(date.fromisoformat(bound.partition("=")[2]) for bound in text.split())
        )

    def open_ended(self) -> ReportDates:
        """Return a copy with the same start date and all other dates set to the far future."""
        return ReportDates.through(_FAR_FUTURE, self.start)

    @classmethod
    def through(cls, end_date: date, start: date = PROGRAMME_START) -> ReportDates:
        """Create the dates for a typical run, using `end_date` for `cutoff`, `monitoring` and `as_of`."""
        return cls(start=start, cutoff=end_date, monitoring=end_date, as_of=end_date)


# Default dates for the named queries.
STANDARD_DATES = ReportDates.through(date(2025, 2, 28))
