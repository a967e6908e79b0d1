"""The follow-up snapshot and positive-contact alerts, updated as observations arrive and the date advances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from kintrace import codes
from kintrace.dates import ReportDates
from kintrace.functions.calendar import in_date_range
from kintrace.operators.joins import skew_join
from kintrace.plans.contacts import get_traced_links
from kintrace.plans.eligibility import get_enrolments
from kintrace.plans.followup import (
    to_snapshot,
    get_first_positives,
    aggregate_facts,
    snapshot_facts,
)
from kintrace.schemas import PATIENT_KEY, PERSON_KEY
from kintrace.sources.records import Records
from kintrace.streaming.clocked import Clock, ClockedJob, through_today
from kintrace.streaming.runner import Target

_CONTACT_KEY = ["contact_id", "us"]


def keep_followup_snapshot(obs: DataFrame, dates: Clock, target: Target) -> DataFrame:
    """Run `LiveSnapshot` with the target's trigger and return the snapshot table."""
    return LiveSnapshot(obs, target, dates).run()


def keep_positive_contact_alerts(
    obs: DataFrame, records: Records, dates: Clock, target: Target
) -> DataFrame:
    """Run `LiveAlerts` with the target's trigger and return the alerts table."""
    return LiveAlerts(obs, records, target, dates).run()


class LiveSnapshot(ClockedJob):
    """Maintains `followup_snapshot` as of the clock's dates, using the latest observation by event time, not arrival.

    A future-dated observation is excluded until its date, and does not supersede earlier ones before then.
    """

    def __init__(self, obs: DataFrame, target: Target, clock: Clock = through_today):
        super().__init__(obs.sparkSession, target, clock)
        facts = snapshot_facts(self._first.open_ended())
        self._gathered = aggregate_facts(obs, facts, self._due())
        self._latest = [F.max(name).alias(name) for name in facts]
        self._facts = target.table(
            "facts", self._gathered, [*PERSON_KEY, "due"], PERSON_KEY
        )
        self.shown = target.table(
            "followup_snapshot", to_snapshot(self._gathered), PERSON_KEY
        )

    def _changes(self) -> DataFrame:
        return self._gathered

    def _store(self, changes: DataFrame) -> None:
        self._facts.update(changes)

    def _apply(self, changes: DataFrame, dates: ReportDates) -> None:
        self._store(changes)
        self.shown.update(self._rows(self._facts.lookup(changes), dates))

    def _whole(self, dates: ReportDates) -> DataFrame:
        return self._rows(self._facts.read(), dates)

    def _rows(self, facts: DataFrame, dates: ReportDates) -> DataFrame:
        return to_snapshot(
            facts.where(col("due") <= dates.monitoring)
            .groupBy(PERSON_KEY)
            .agg(*self._latest)
        )


class LiveAlerts(ClockedJob):
    """Maintains one alert per enrolled patient and linked contact who tested positive.

    An alert appears once both the enrolment date and the test date are reached. Links and enrolments are loaded on the
    first run and whenever the date changes, so newer ones supplied on restart take effect at the next date change.
    """

    def __init__(
        self,
        obs: DataFrame,
        records: Records,
        target: Target,
        clock: Clock = through_today,
    ):
        super().__init__(obs.sparkSession, target, clock)
        open_dates = self._first.open_ended()
        alert_key = [*_CONTACT_KEY, "patient_id"]
        links = get_traced_links(records.relationship).withColumnRenamed(
            "conviventePersonId", "contact_id"
        )
        self._pairs = (
            skew_join(
                links, get_enrolments(records.cohort_member, open_dates), PATIENT_KEY
            )
            .where(col("patient_id") != col("contact_id"))
            .groupBy(*alert_key, "enrolled_on")
            .agg(bool_or(col("relationship") == codes.PARTNER_LINK).alias("partner"))
        )
        self._found = get_first_positives(
            obs, open_dates.start, open_dates.monitoring
        ).withColumnRenamed("person_id", "contact_id")
        self._watched = target.table("watched", self._pairs, alert_key, _CONTACT_KEY)
        self._positives = target.table("positives", self._found, _CONTACT_KEY)
        self.shown = target.table(
            "alerts", _build_alerts(self._pairs, self._found, open_dates), alert_key
        )

    def _changes(self) -> DataFrame:
        return self._found

    def _store(self, changes: DataFrame) -> None:
        self._positives.update(changes)

    def _apply(self, changes: DataFrame, dates: ReportDates) -> None:
        self._store(changes)
        self.shown.update(_build_alerts(self._watched.lookup(changes), changes, dates))

    def _whole(self, dates: ReportDates) -> DataFrame:
        self._watched.replace(self._pairs)
        return _build_alerts(self._watched.read(), self._positives.read(), dates)


def _build_alerts(
    pairs: DataFrame, positives: DataFrame, dates: ReportDates
) -> DataFrame:
    is_due = (col("enrolled_on") <= dates.cutoff) & in_date_range(
        "first_positive", last=dates.monitoring
    )
    alerts = skew_join(pairs, positives, _CONTACT_KEY).where(is_due)
    return alerts.select("us", "patient_id", "contact_id", "first_positive", "partner")
