"""Schemas for the source tables and the published report.

`us` identifies the facility. Ids are only unique within a facility, so every key includes `us`. Keys list the id
first throughout the library: Spark sorts on a prefix of the first key, and `us` has too low a cardinality to help.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
LOCAL_TIME = TimestampNTZType()

PERSON_KEY = ["person_id", "us"]
PATIENT_KEY = ["patient_id", "us"]
CONTACT_KEY = ["conviventePersonId", "us"]
ENCOUNTER_KEY = ["encounter_id", "us"]
OBS_KEY = ["obs_id", "us"]


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


def without(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named columns."""
    return StructType([field for field in schema if field.name not in names])


# Tables in each facility's database. Their size grows with the population.
CLINICAL_TABLES = {
    "obs": columns(
        obs_id=ID,
        us=TEXT,
        person_id=ID,
        encounter_id=ID,
        concept_id=INT,
        obs_datetime=LOCAL_TIME,
        obs_group_id=ID,
        value_coded=INT,
        value_datetime=LOCAL_TIME,
        value_text=TEXT,
        comments=TEXT,
        voided=INT,
        date_created=LOCAL_TIME,
        date_voided=LOCAL_TIME,
    ),
    "encounter": columns(
        encounter_id=ID,
        us=TEXT,
        patient_id=ID,
        encounter_type=INT,
        location_id=INT,
        encounter_datetime=LOCAL_TIME,
        voided=INT,
        date_created=LOCAL_TIME,
    ),
    "person": columns(
        person_id=ID, us=TEXT, gender=TEXT, birthdate=DAY, patient_voided=INT
    ),
    "relationship": columns(person_a=ID, us=TEXT, person_b=ID, relationship=INT),
    "person_name": columns(
        person_name_id=ID,
        us=TEXT,
        person_id=ID,
        given_name=TEXT,
        middle_name=TEXT,
        family_name=TEXT,
        voided=INT,
    ),
    "patient_identifier": columns(
        patient_identifier_id=ID, us=TEXT, patient_id=ID, identifier=TEXT, voided=INT
    ),
    "person_address": columns(
        person_address_id=ID,
        us=TEXT,
        person_id=ID,
        address1=TEXT,
        address5=TEXT,
        address6=TEXT,
        voided=INT,
    ),
    "person_attribute": columns(
        person_id=ID, us=TEXT, person_attribute_type_id=INT, value=TEXT, voided=INT
    ),
    "cohort_member": columns(
        patient_id=ID, us=TEXT, cohort_id=INT, date_created=LOCAL_TIME
    ),
    "user_account": columns(
        user_id=ID, us=TEXT, system_id=TEXT, username=TEXT, person_id=ID
    ),
}

# Facility reference tables. Their size does not grow with the population.
FACILITY_TABLES = {
    "facility": columns(
        us=TEXT,
        properties=ArrayType(columns(property=TEXT, property_value=TEXT)),
        locations=ArrayType(columns(location_id=INT, name=TEXT)),
        encounter_types=ArrayType(columns(encounter_type_id=INT, uuid=TEXT)),
        relationship_types=ArrayType(
            columns(relationship_type_id=INT, a_is_to_b=TEXT, b_is_to_a=TEXT)
        ),
    ),
    "org_units": columns(us_names=TEXT, orgunit_parent=TEXT),
}

SOURCE_TABLES = CLINICAL_TABLES | FACILITY_TABLES

# Change data capture record for an updated, voided or deleted observation, with the full row after the change.
OBS_CHANGE = concat_schemas(
    columns(change_id=ID, changed_at=LOCAL_TIME, deleted=INT), CLINICAL_TABLES["obs"]
)

# Columns that must be non-null in delivered files. All other columns are nullable.
REQUIRED_COLUMNS = {
    "obs": (
        "obs_id",
        "us",
        "person_id",
        "concept_id",
        "obs_datetime",
        "voided",
        "date_created",
    ),
    "encounter": (
        "encounter_id",
        "us",
        "patient_id",
        "encounter_type",
        "encounter_datetime",
        "voided",
        "date_created",
    ),
    "person": ("person_id", "us"),
    "relationship": ("person_a", "us", "person_b", "relationship"),
    "person_name": ("person_name_id", "us", "person_id", "voided"),
    "patient_identifier": ("patient_identifier_id", "us", "patient_id", "voided"),
    "person_address": ("person_address_id", "us", "voided"),
    "person_attribute": ("person_id", "us", "person_attribute_type_id", "voided"),
    "cohort_member": ("patient_id", "us", "cohort_id"),
    "user_account": ("user_id", "us", "system_id", "person_id"),
    "facility": ("us",),
    "org_units": (),
}


def get_source_schema(name: str) -> StructType:
    """Return a table's schema as stored at its source facility, which omits the `us` column."""
    return without(SOURCE_TABLES[name], "us")


# Column names, including misspellings, are kept for compatibility with downstream consumers.
LINE_LIST = columns(
    patient_id=ID,
    data_aceita=LOCAL_TIME,
    data_testagem=LOCAL_TIME,
    local_teste=TEXT,
    indexOrigemCi=TEXT,
    conviventePersonId=ID,
    relationship=INT,
    relacionamentoComIndice=TEXT,
    hivTestResultId=INT,
    hivTestResult=TEXT,
    hivTestDate=DAY,
    allocationDate=DAY,
    allocatedToUserName=TEXT,
    allocatedToPersonName=TEXT,
    testOferred=TEXT,
    obsTesteOferedDate=LOCAL_TIME,
    testAccepted=TEXT,
    obsTesteAcceptedDate=LOCAL_TIME,
    nidContact=TEXT,
    hivTestResultIdAfter=INT,
    hivTestResultAfter=TEXT,
    hivTestDateAfter=DAY,
    artStartDate=DAY,
    notFoundReason=TEXT,
    referredHFName=TEXT,
    personContactAge=LongType(),
    personContactName=TEXT,
    personIndexName=TEXT,
    personContactId=ID,
    personContactGender=TEXT,
    personIndexGender=TEXT,
    personIndexAge=LongType(),
    nidIndex=TEXT,
    indexAddress=TEXT,
    telefone=TEXT,
    us=TEXT,
)

UNNUMBERED_REPORT = concat_schemas(
    LINE_LIST, columns(periodo_alocacao=TEXT, sync_date=TimestampType(), distrito=TEXT)
)
REPORT = concat_schemas(columns(id=ID), UNNUMBERED_REPORT)

RUN_AUDIT = columns(
    us=TEXT, status=TEXT, reason=TEXT, rows_found=LongType(), rows_published=LongType()
)
