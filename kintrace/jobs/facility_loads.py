"""Store the report by facility, so that individual facilities can be reloaded and long runs resumed.

The table has no `id` column, because global row numbering would make every facility depend on the others.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kintrace import schemas
from kintrace.dates import ReportDates
from kintrace.jobs.report_run import with_load_time
from kintrace.operators.shape import create_empty_table
from kintrace.plans.report import build_report_rows
from kintrace.sources.records import Records
from kintrace.storage.versioned import FacilityTable, TableVersion

# Each row records the monitoring date and attempt number of the run that wrote it.
FACILITY_REPORT = schemas.concat_schemas(
    schemas.UNNUMBERED_REPORT,
    schemas.columns(run_date=schemas.DAY, attempt=schemas.INT),
)


def facility_report_table(spark: SparkSession, target: str) -> FacilityTable:
    """Return the report table under `target`, whose rows are overwritten per facility."""
    return FacilityTable(spark, f"{target}/facility_report", FACILITY_REPORT)


def _build_stamped_rows(
    records: Records, dates: ReportDates, attempt: int = 1
) -> DataFrame:
    audit_columns = {"run_date": lit(dates.monitoring), "attempt": lit(attempt)}
    return with_load_time(build_report_rows(records, dates)).withColumns(audit_columns)


def _stage_facilities(
    table: FacilityTable,
    records: Records,
    dates: ReportDates,
    facilities: Collection[str],
    attempt: int = 1,
) -> TableVersion:
    rows = _build_stamped_rows(records.of_facilities(facilities), dates, attempt)
    return table.stage_swap(rows, cleared=facilities)


def stage_all_facilities(
    table: FacilityTable, records: Records, dates: ReportDates
) -> TableVersion:
    """Stage one run's rows. Committing the returned version overwrites the whole table."""
    return table.stage_replacement(_build_stamped_rows(records, dates))


def load_all_facilities(
    table: FacilityTable, records: Records, dates: ReportDates
) -> None:
    """Overwrite the whole table with one run's rows, unless the run produces none."""
    staged = stage_all_facilities(table, records, dates)
    if staged.folders:
        table.commit(staged)


def reload_facilities(
    table: FacilityTable,
    records: Records,
    dates: ReportDates,
    facilities: Collection[str],
) -> None:
    """Recompute and overwrite only the given facilities. A facility that now has no rows is cleared."""
    table.commit(_stage_facilities(table, records, dates, facilities))


class Attempt:
    """One attempt at a resumable run. Progress is restored solely from the checkpoint stored in the table.

    Rows become visible in the same commit that marks their facilities as finished. Uncommitted rows from an
    interrupted attempt are therefore never visible, and the next attempt rewrites them.
    """

    def __init__(self, table: FacilityTable, records: Records, dates: ReportDates):
        self._table = table
        self._records = records
        self._dates = dates
        run_id, version = str(dates), table.version()
        checkpoint = (
            version.notes
            if version.notes.get("run") == run_id
            else {"attempt": 0, "finished": []}
        )
        self.number = checkpoint["attempt"] + 1
        table.commit(
            version.successor(),
            run=run_id,
            attempt=self.number,
            finished=checkpoint["finished"],
        )

    def unfinished(self) -> list[str]:
        """Return the facilities that no attempt has marked as finished, in code point order."""
        finished = set(self._table.note("finished"))
        return [name for name in self._records.facility_names() if name not in finished]

    def write(self, facilities: Sequence[str]) -> TableVersion:
        """Compute and stage the facilities' rows without committing them."""
        return _stage_facilities(
            self._table, self._records, self._dates, facilities, self.number
        )

    def finish(self, facilities: Sequence[str]) -> None:
        """Commit the facilities' rows and mark the facilities as finished, including any with no rows."""
        if facilities:
            self._table.commit(
                self.write(facilities),
                finished=[*self._table.note("finished"), *facilities],
            )

    def finish_all(self, batch_size: int = 10) -> None:
        """Load the remaining facilities, then clear any no longer listed. An interruption loses at most one batch."""
        remaining = self.unfinished()
        for start in range(0, len(remaining), batch_size):
            self.finish(remaining[start : start + batch_size])
        if removed_facilities := self._table.facilities() - set(
            self._records.facility_names()
        ):
            self._table.commit(
                self._table.stage_swap(
                    create_empty_table(self._table.spark, FACILITY_REPORT),
                    removed_facilities,
                )
            )
