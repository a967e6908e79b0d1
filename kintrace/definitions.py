"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its `sql` folder. They favour clarity over performance, so tests can
validate the Spark plans against them. In a template, `${start}` and the other run dates expand to date literals,
`${SITE_LABELS}` and the other label mappings to map literals, `${name}` to another definition, and
`${name@2024-12-31}` to that definition rendered with the given end date.
"""

import re
from dataclasses import asdict
from datetime import date
from pathlib import Path

from kintrace import codes
from kintrace.dates import STANDARD_DATES, ReportDates

_PLACEHOLDER = re.compile(r"\$\{(\w+)(?:@([\d-]+))?\}")


def render_sql_definition(name: str, dates: ReportDates = STANDARD_DATES) -> str:
    """Render the named SQL template into a statement that runs against views named after the source tables."""
    run_dates = asdict(dates)

    def expand_placeholder(match: re.Match) -> str:
        key, end_date = match.groups()
        if key in run_dates:
            return f"DATE '{run_dates[key]}'"
        if key.endswith("_LABELS"):
            return f"(MAP {getattr(codes, key)})"
        subquery_dates = (
            ReportDates.through(date.fromisoformat(end_date), dates.start)
            if end_date
            else dates
        )
        return f"(\n{render_sql_definition(key, subquery_dates)})"

    (sql_path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _PLACEHOLDER.sub(expand_placeholder, sql_path.read_text(encoding="utf-8"))
