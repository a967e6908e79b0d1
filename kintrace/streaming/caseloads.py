"""Streaming count of the patients assigned to each worker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kintrace.functions.observations import latest_obs
from kintrace.operators.shape import union_by_name
from kintrace.plans.allocations import WORKER_KEY, get_named_allocations
from kintrace.schemas import PERSON_KEY
from kintrace.storage.workspace import materialize
from kintrace.streaming.runner import Target


def get_current_assignees(obs: DataFrame) -> DataFrame:
    """Return the `system_id` and timestamp of each person's latest allocation. `obs` may be a streaming DataFrame."""
    latest = (
        get_named_allocations(obs)
        .groupBy(PERSON_KEY)
        .agg(latest_obs("system_id").alias("latest"))
    )
    return latest.select(*PERSON_KEY, "latest.system_id", "latest.obs_datetime")


def patients_held(assignments: DataFrame) -> DataFrame:
    """Return each worker's patient count and latest allocation timestamp."""
    return assignments.groupBy("us", "system_id").agg(
        count("*").alias("patients"), F.max("obs_datetime").alias("newest_allocation")
    )


def keep_worker_caseloads(obs: DataFrame, target: Target) -> DataFrame:
    """Incrementally maintain `patients_held`.

    A reallocation recomputes the counts of both workers. A worker with no remaining patients is removed.
    """
    spark = obs.sparkSession
    changes = get_current_assignees(obs)
    assignments = target.table("holders", changes, PERSON_KEY)
    rosters = target.table("rosters", changes, [*WORKER_KEY, "person_id"], WORKER_KEY)
    caseloads = target.table("caseloads", patients_held(changes), WORKER_KEY)

    def process_batch(batch: DataFrame, _: int) -> None:
        updated = materialize(batch, spark)
        previous = materialize(assignments.lookup(updated))
        affected_workers = materialize(
            union_by_name([updated, previous]).select(WORKER_KEY).distinct()
        )
        rosters.update(updated, cleared=previous)
        caseloads.update(
            patients_held(rosters.lookup(affected_workers)), cleared=affected_workers
        )
        # Commit assignments last, so a batch retried after a partial failure still finds the previous workers.
        assignments.update(updated)

    target.for_each_batch(changes, process_batch)
    return caseloads.read()
