"""Facility lookups derived from each facility's metadata and the org-unit list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    count,
    explode,
    inline,
    when,
)

from kintrace import codes


def _default_location_id() -> Column:
    """Return the smallest id among the locations that match the facility's default location setting."""
    settings = F.filter(
        "properties", lambda entry: entry["property"] == codes.DEFAULT_LOCATION_PROPERTY
    )
    matches = F.filter(
        "locations",
        lambda location: array_contains(settings["property_value"], location["name"]),
    )
    return array_min(matches["location_id"]).alias("location_id")


def get_default_locations(facility: DataFrame) -> DataFrame:
    """Return each facility's default `location_id`, or null if its settings match no known location."""
    return facility.select("us", _default_location_id())


def count_district_listings(org_units: DataFrame) -> DataFrame:
    """Count each facility's rows in the org-unit list. The district is null unless there is exactly one."""
    row_count = count("*")
    return org_units.groupBy(col("us_names").alias("us")).agg(
        row_count.alias("district_rows"),
        when(row_count == 1, F.max("orgunit_parent")).alias("distrito"),
    )


def build_facility_lookup(facility: DataFrame, org_units: DataFrame) -> DataFrame:
    """Build a lookup of each facility's default location and district."""
    return (
        get_default_locations(facility)
        .join(count_district_listings(org_units), "us", "left")
        .fillna(0, ["district_rows"])
    )


def get_index_form_types(facility: DataFrame) -> DataFrame:
    """Return each facility's `encounter_type` for the index-testing form, with its default `location_id`."""
    form_types = F.filter(
        "encounter_types", lambda entry: entry["uuid"] == codes.INDEX_FORM_UUID
    )
    type_id = explode(form_types["encounter_type_id"]).alias("encounter_type")
    return facility.select("us", _default_location_id(), type_id)


def get_link_labels(facility: DataFrame) -> DataFrame:
    """Return the `a_is_to_b` and `b_is_to_a` labels for each facility and `relationship` type."""
    return facility.select("us", inline("relationship_types")).withColumnRenamed(
        "relationship_type_id", "relationship"
    )
