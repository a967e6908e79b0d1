"""Incremental maintenance of the line list as records arrive, observations are corrected and report dates advance.

Spark's state store reduces each micro-batch to the changed `facts` of a few people, without rereading earlier records.
Facts and links are stored in tables bucketed by person. A one-hop link traversal finds the contacts a batch can affect,
and only their rows are recomputed. A date change can alter anyone's age, so it triggers a full refresh.
"""

from functools import lru_cache, partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from kintrace.concurrency import parallel_map
from kintrace.dates import ReportDates
from kintrace.jobs.line_list_merge import line_list_table
from kintrace.operators.joins import skew_join
from kintrace.operators.shape import union_by_name
from kintrace.plans.allocations import WORKER_KEY, deduplicate_accounts
from kintrace.schemas import CONTACT_KEY, PATIENT_KEY, PERSON_KEY
from kintrace.sources.records import Records
from kintrace.storage.versioned import VersionedTable
from kintrace.storage.workspace import (
    Materializer,
    caching,
    coalesce_by_size,
    materialize,
)
from kintrace.streaming import corrections, facts
from kintrace.streaming.clocked import Clock, ClockedJob, through_today
from kintrace.streaming.facts import SUBJECT_KEY
from kintrace.streaming.listing import LineListRules
from kintrace.streaming.runner import Target, read_stream

# Facts that can affect the rows of a person's contacts. Personal details only do so if the person is enrolled.
_HAS_PATIENT_FACTS = " OR ".join(
    f"{fact} IS NOT NULL"
    for fact in ("enrolled_on", "treatment", "encounter_datetime", "allocation")
)


class _BatchChanges(NamedTuple):
    """A micro-batch's updated facts and links (`changed`), and subjects a correction may have cleared (`emptied`)."""

    changed: DataFrame
    emptied: DataFrame | None
    has_links: bool
    has_staff: bool

    def people(self) -> DataFrame:
        """Return the people affected by the batch. `as_patient` is false for changes that affect only a contact."""
        people = self.changed.select(
            *PERSON_KEY, expr(_HAS_PATIENT_FACTS).alias("as_patient")
        )
        return (
            people
            if self.emptied is None
            else people.union(self.emptied.select(*PERSON_KEY, lit(True)))
        )

    def staff(self) -> DataFrame:
        return self.changed.where("is_staff").select(*PERSON_KEY, "name")


def keep_line_list(
    obs: DataFrame,
    records: Records,
    dates: Clock,
    target: Target,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Run a `LiveLineList` job with the target's trigger settings."""
    return LiveLineList(obs, records, target, dates, changes).run()


class LiveLineList(ClockedJob):
    """Streaming job that materializes the line list over all rows received so far, for the clock's report dates.

    `obs` must be a stream. The other clinical tables in `records` are either all streams or snapshotted on the first
    run. Rows may arrive in any order, even before the rows they reference. A facility's dictionaries are applied to
    its forms and links on arrival. If a job will ever consume `changes`, that stream must be passed on the first run.
    """

    def __init__(
        self,
        obs: DataFrame,
        records: Records,
        target: Target,
        clock: Clock = through_today,
        changes: DataFrame | None = None,
    ):
        super().__init__(obs.sparkSession, target, clock)
        subjects = facts.obs_subjects(self._first, self._due())
        registrations = self._registrations(records)
        self._fact_columns = facts.fact_aggregates(self._first)
        self._listing = lru_cache(1)(LineListRules)
        self._entries = None
        if changes is None:
            self._arrivals = union_by_name(
                [facts.build_obs_entries(obs, subjects), registrations]
            )
        else:
            self._arrivals = corrections.apply_corrections(
                obs, changes, subjects, registrations
            )
            self._entries = target.table(
                "entries", self._arrivals, corrections.ENTRY_KEY, SUBJECT_KEY
            )
        self._summaries = facts.append_links(
            facts.aggregate_subject_facts(self._arrivals, self._fact_columns),
            registrations,
        )

        self.shown, links = line_list_table(
            self._spark, target.folder, target.buckets
        ), _extract_links(self._summaries)
        self._facts = target.table(
            "facts",
            self._summaries.drop("link"),
            ["person_id", *SUBJECT_KEY],
            PERSON_KEY,
        )
        self._links = target.table("links", links, links.columns, PERSON_KEY)
        self._staff = target.table(
            "staff",
            _select_named_accounts(self._summaries),
            [*WORKER_KEY, "user_id"],
            WORKER_KEY,
        )

    def _registrations(self, records: Records) -> DataFrame:
        """Return registration entries as a stream. Static tables are snapshotted once and read as a bounded stream."""
        entries = facts.build_registration_entries(records, self._first)
        if entries.isStreaming:
            return entries
        snapshot = VersionedTable(
            self._spark, f"{self._target.folder}/fixed_records", entries.schema
        )
        if not snapshot.exists():
            snapshot.replace(facts.preaggregate_registrations(entries))
        return read_stream(self._spark, *snapshot.paths(), snapshot.schema)

    def _changes(self) -> DataFrame:
        return self._arrivals if self._entries else self._summaries

    def _store(self, changed_df: DataFrame) -> None:
        batch = self._summed_up(changed_df)
        parallel_map(
            self._spark,
            call,
            [partial(self._store_facts, batch), partial(self._store_links, batch)],
        )

    def _apply(self, changed_df: DataFrame, dates: ReportDates) -> None:
        batch = self._summed_up(changed_df)
        people = batch.people()
        with caching() as cache:
            if batch.has_staff:
                self._store_facts(batch)
                contacts, links = self._reach(
                    batch,
                    union_by_name([people, self._patients_of(batch.staff())]),
                    cache,
                )
            else:
                steps = [
                    partial(self._reach, batch, people, cache),
                    partial(self._store_facts, batch),
                ]
                (contacts, links), _ = parallel_map(self._spark, call, steps)
            facts_df = coalesce_by_size(
                materialize(
                    self._facts.lookup(
                        contacts.union(_select_patients_as_persons(links))
                    )
                )
            )
            self.shown.update(
                self._rows(links, facts_df, dates), cleared=contacts.toDF(*CONTACT_KEY)
            )

    def _summed_up(self, changed_df: DataFrame) -> _BatchChanges:
        withdrawn_df = None
        if self._entries:
            entries = corrections.upsert_and_get_subject_entries(
                self._entries, changed_df.where(~facts.is_link())
            )
            withdrawn_df = changed_df.where("withdrawn AND person_id IS NOT NULL")
            changed_df = materialize(
                facts.append_links(
                    facts.aggregate_subject_facts(entries, self._fact_columns),
                    changed_df,
                )
            )
        changed_df = coalesce_by_size(changed_df)
        return _BatchChanges(
            changed_df,
            withdrawn_df,
            *changed_df.agg(count("link") > 0, count("is_staff") > 0).collect()[0],
        )

    def _store_links(self, batch: _BatchChanges) -> None:
        if batch.has_links:
            self._links.update(_extract_links(batch.changed).distinct())

    def _store_facts(self, batch: _BatchChanges) -> None:
        self._facts.update(batch.changed.where("link IS NULL"), batch.emptied)
        if batch.has_staff:
            self._staff.update(
                _select_named_accounts(
                    skew_join(
                        self._accounts_of(batch.staff()), batch.staff(), PERSON_KEY
                    )
                )
            )

    def _accounts_of(self, staff: DataFrame) -> DataFrame:
        return (
            self._facts.lookup(staff)
            .where(col("kind") == facts.ACCOUNT)
            .select(*PERSON_KEY, "account")
        )

    def _patients_of(self, staff: DataFrame) -> DataFrame:
        """Return all patients ever allocated to `staff`. Only this lookup needs a full scan; staff rarely change."""
        allocations = (
            self._facts.read()
            .where(col("kind") == facts.ALLOCATION)
            .select("*", "allocation.system_id")
        )
        staff_allocations = skew_join(
            allocations,
            self._accounts_of(staff).select("us", "account.*"),
            WORKER_KEY,
            "left_semi",
        )
        return staff_allocations.select(*PERSON_KEY, lit(True).alias("as_patient"))

    def _reach(
        self, batch: _BatchChanges, people: DataFrame, cache: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Store the batch's links, then return the contacts that changes to `people` can affect and all their links."""
        self._store_links(batch)
        # Links are stored in both directions, so looking up a patient's links yields their contacts.
        linked_contacts = _select_patients_as_persons(
            self._links.lookup(people.where("as_patient"))
        )
        contacts = cache(people.select(PERSON_KEY).union(linked_contacts).distinct())
        return contacts, cache(self._links.lookup(contacts))

    def _whole(self, dates: ReportDates) -> DataFrame:
        return self._rows(self._links.read(), self._facts.read(), dates)

    def _rows(
        self, links: DataFrame, facts_df: DataFrame, dates: ReportDates
    ) -> DataFrame:
        return self._listing(dates).rows(
            links, facts_df, deduplicate_accounts(self._staff.read())
        )


def _extract_links(summaries: DataFrame) -> DataFrame:
    """Return the link rows, with the contact as `person_id`."""
    return summaries.where("link IS NOT NULL").select(*PERSON_KEY, "link.*")


def _select_named_accounts(df: DataFrame) -> DataFrame:
    return df.where("name IS NOT NULL").select("us", "account.*", "name.*")


def _select_patients_as_persons(links: DataFrame) -> DataFrame:
    return links.select(PATIENT_KEY).toDF(*PERSON_KEY)
