"""Determine which field worker each patient is allocated to."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from kintrace.dates import ReportDates
from kintrace.functions.calendar import in_date_range, reporting_period
from kintrace.functions.observations import is_allocation, latest_obs, obs_day
from kintrace.functions.text import full_name
from kintrace.operators.joins import skew_join
from kintrace.operators.latest import latest_per_key
from kintrace.plans.people import NAME_PARTS, NAME_PRIORITY_COLUMNS, get_preferred_names
from kintrace.schemas import OBS_KEY, PERSON_KEY
from kintrace.sources.records import Records

WORKER_KEY = ["system_id", "us"]


def get_allocation_log(obs: DataFrame) -> DataFrame:
    """Return all allocations, with the worker's `system_id` as it was entered."""
    return obs.where(is_allocation()).select(
        *OBS_KEY, "person_id", "obs_datetime", col("value_text").alias("system_id")
    )


def get_named_allocations(obs: DataFrame) -> DataFrame:
    """Return the allocations with a non-null `system_id`, whether or not it matches a known account."""
    return get_allocation_log(obs).where(col("system_id").isNotNull())


def get_window_allocations(obs: DataFrame, dates: ReportDates) -> DataFrame:
    """Return the allocations within the reporting window."""
    return get_allocation_log(obs).where(
        in_date_range("obs_datetime", dates.start, dates.monitoring)
    )


def get_group_parent_ids(obs: DataFrame) -> DataFrame:
    """Return the ids referenced as a parent by any observation, including voided ones."""
    return (
        obs.where(col("obs_group_id").isNotNull())
        .groupBy(col("obs_group_id").alias("obs_id"), "us")
        .agg(lit(True).alias("has_children"))
    )


def build_worker_directory(records: Records) -> DataFrame:
    """Build a lookup of username and worker name by `system_id`, excluding accounts with no name row.

    A voided name is used if there is no other. Accounts that share an id are deduplicated by name priority.
    """
    # Filter the names to staff first to avoid shuffling everyone else's a second time.
    staff_keys = records.user_account.select(PERSON_KEY).distinct()
    staff_names = staff_keys.join(
        get_preferred_names(records.about(lambda: staff_keys).person_name), PERSON_KEY
    )
    return deduplicate_accounts(
        skew_join(records.user_account, staff_names, PERSON_KEY)
    )


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep one account per worker key. `accounts` must already be joined to the output of `get_preferred_names`."""
    priority_cols = [*NAME_PRIORITY_COLUMNS, "user_id"]
    accounts = accounts.select(
        *WORKER_KEY,
        *priority_cols,
        "username",
        full_name(*NAME_PARTS).alias("worker_name")
    )
    return latest_per_key(accounts, WORKER_KEY, priority_cols).select(
        "us", "system_id", "username", "worker_name"
    )


def get_allocation_days(allocations: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each person's days with an allocation whose `has_children` is null, and the day's last known `worker`."""
    return (
        skew_join(allocations, directory, WORKER_KEY, "left")
        .groupBy(*PERSON_KEY, obs_day().alias("allocationDate"))
        .agg(
            bool_or(col("has_children").isNull()).alias("has_childless"),
            latest_obs(
                "username", "worker_name", where=col("worker_name").isNotNull()
            ).alias("worker"),
        )
        .where("has_childless")
        .drop("has_childless")
    )


def get_current_allocations(records: Records, dates: ReportDates) -> DataFrame:
    """Return each person's latest allocation day and the last known worker allocated on that day.

    Only days with an allocation that has no child observations count. If none of the latest day's workers is in
    the worker directory, the person is excluded; there is no fallback to earlier days.
    """
    allocations = get_window_allocations(records.obs, dates).join(
        get_group_parent_ids(records.obs), OBS_KEY, "left"
    )
    allocation_days = get_allocation_days(allocations, build_worker_directory(records))
    return (
        latest_per_key(allocation_days, PERSON_KEY, ["allocationDate"])
        .where(col("worker").isNotNull())
        .select(
            "us",
            "person_id",
            "allocationDate",
            col("worker.username").alias("allocatedToUserName"),
            col("worker.worker_name").alias("allocatedToPersonName"),
        )
    )


def get_worker_allocations(records: Records, dates: ReportDates) -> DataFrame:
    """Return each person's most recently allocated worker and the reporting period of that allocation."""
    return get_current_allocations(records, dates).withColumn(
        "periodo_alocacao", reporting_period("allocationDate")
    )
