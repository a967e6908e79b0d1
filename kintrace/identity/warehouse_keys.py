"""Gap-free surrogate keys that are unique across facilities, so that all observations can share one table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kintrace.operators.joins import skew_join
from kintrace.operators.numbering import add_row_number
from kintrace.operators.shape import union_by_name
from kintrace.schemas import OBS_KEY, PERSON_KEY
from kintrace.sources.records import Records


def obs_warehouse_keys(records: Records) -> DataFrame:
    """Return surrogate keys for each observation, its person and its parent, numbered by facility and then by id."""
    obs = add_row_number(
        records.obs.select(*OBS_KEY, "person_id", "obs_group_id"),
        ["us", "obs_id"],
        "obs_key",
    )
    person_keys = add_row_number(
        records.person.select(PERSON_KEY), ["us", "person_id"], "person_key"
    )
    parent_keys = obs.select(
        "us", col("obs_id").alias("obs_group_id"), col("obs_key").alias("parent_key")
    )
    # Most observations have no parent, so exclude them from the parent join to avoid shuffling them.
    has_parent = col("obs_group_id").isNotNull()
    obs_with_parent_keys = union_by_name(
        [
            skew_join(
                obs.where(has_parent), parent_keys, ["obs_group_id", "us"], "left"
            ),
            obs.where(~has_parent),
        ]
    )
    return skew_join(obs_with_parent_keys, person_keys, PERSON_KEY, "left").select(
        "us", "obs_id", "obs_key", "person_key", "parent_key"
    )
