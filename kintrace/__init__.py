"""Contact-tracing line lists and analytics, computed on Spark from multi-facility clinical records."""

from kintrace.dates import ReportDates
from kintrace.sources.records import Records, read_records

__all__ = ["Records", "ReportDates", "read_records"]
