"""Data quality checks on the source records and the report, for data clerks to review and correct."""
