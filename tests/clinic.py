"""Test data builders for small facilities. All names, numbers and results are synthetic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kintrace import codes
from kintrace.schemas import OBS_CHANGE, SOURCE_TABLES

TABLES = SOURCE_TABLES | {"obs_change": OBS_CHANGE}

INDEX_FORM = 1
OWN_LOCATION = 1
FACILITY_SITE = 21154
COMMUNITY_SITE = 6403
INDEX, CONTACT = 1, 2


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


class Clinic:
    """Builder for one facility's tables. Methods that add rows return `self` so that calls can be chained."""

    def __init__(
        self,
        us: str,
        districts: Iterable[str | None] = ("north",),
        default_location: str = "Main",
    ):
        self.us = us
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self.rows["org_units"] = [
            {"us_names": us, "orgunit_parent": district} for district in districts
        ]
        self.add(
            "facility",
            properties=[
                (codes.DEFAULT_LOCATION_PROPERTY, default_location),
                ("other", "Annex"),
            ],
            locations=[(OWN_LOCATION, "Main"), (2, "Annex")],
            encounter_types=[(INDEX_FORM, codes.INDEX_FORM_UUID), (2, "other")],
            relationship_types=[
                (link, f"a-{link}", f"b-{link}") for link in (*codes.TRACED_LINKS, 9)
            ],
        )

    def add(self, table: str, **values: object) -> Clinic:
        """Add a row. By default it is non-voided and gets an auto-incremented ID, if the table has an ID column."""
        self.rows[table].append(
            {
                "us": self.us,
                "voided": 0,
                f"{table}_id": len(self.rows[table]) + 1,
                **values,
            }
        )
        return self

    def person(
        self, person_id: int, born: str | None = "1994-01-01", **values: object
    ) -> Clinic:
        birthdate = born and day(born)
        return self.add(
            "person",
            **{
                "person_id": person_id,
                "birthdate": birthdate,
                "patient_voided": 0,
                **values,
            },
        )

    def obs(
        self,
        person_id: int,
        concept: int,
        time: str,
        answer: int | None = None,
        **values: object,
    ) -> Clinic:
        base_row = {
            "person_id": person_id,
            "concept_id": concept,
            "obs_datetime": parse_datetime(time),
            "date_created": parse_datetime(time),
        }
        return self.add("obs", **{**base_row, "value_coded": answer, **values})

    def change(self, obs_id: int, **values: object) -> Clinic:
        """Add the facility's next change event for an observation. Unspecified columns keep their original values."""
        (original,) = (row for row in self.rows["obs"] if row["obs_id"] == obs_id)
        return self.add(
            "obs_change",
            **{
                **original,
                "change_id": len(self.rows["obs_change"]),
                "deleted": 0,
                **values,
            },
        )

    def tested(self, time: str, answer: int | None, person_id: int = CONTACT) -> Clinic:
        return self.obs(person_id, codes.HIV_TESTS[0], time, answer)

    def form(
        self,
        patient_id: int,
        time: str,
        site: int | None = FACILITY_SITE,
        tested: str | None = None,
        **values: object,
    ) -> Clinic:
        encounter_fields = {
            "encounter_type": INDEX_FORM,
            "location_id": OWN_LOCATION,
            **values,
        }
        self.add(
            "encounter",
            patient_id=patient_id,
            encounter_datetime=parse_datetime(time),
            date_created=parse_datetime(time),
            **encounter_fields,
        )
        encounter_id = self.rows["encounter"][-1]["encounter_id"]
        if site:
            self.obs(patient_id, codes.TEST_SITE, time, site, encounter_id=encounter_id)
        if tested:
            self.obs(
                patient_id,
                codes.TEST_DATE,
                time,
                value_datetime=parse_datetime(tested),
                encounter_id=encounter_id,
            )
        return self

    def enrol(self, patient_id: int, time: str = "2024-02-01") -> Clinic:
        return self.add(
            "cohort_member",
            patient_id=patient_id,
            cohort_id=codes.TRACING_COHORT,
            date_created=parse_datetime(time),
        )

    def link(
        self, person_a: int, person_b: int, relationship_type: int = codes.PARTNER_LINK
    ) -> Clinic:
        return self.add(
            "relationship",
            person_a=person_a,
            person_b=person_b,
            relationship=relationship_type,
        )

    def worker(self, system_id: str, person_id: int = 90) -> Clinic:
        self.add(
            "user_account",
            user_id=person_id,
            system_id=system_id,
            username=system_id,
            person_id=person_id,
        )
        return self.add(
            "person_name", person_id=person_id, given_name="Field", family_name="Worker"
        )

    def allocate(
        self, time: str, system_id: str, patient_id: int = INDEX, **values: object
    ) -> Clinic:
        return self.obs(
            patient_id, codes.ALLOCATION, time, value_text=system_id, **values
        )

    def couple(
        self,
        link: tuple[int, int, int] = (INDEX, CONTACT, codes.PARTNER_LINK),
        born: tuple[str | None, str | None] = ("1994-01-01", "1996-01-01"),
        form_time: str = "2024-02-01",
    ) -> Clinic:
        """Add an enrolled index patient with a valid form, and one linked contact without observations."""
        return (
            self.person(INDEX, born[0])
            .person(CONTACT, born[1])
            .enrol(INDEX)
            .form(INDEX, form_time)
            .link(*link)
        )


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def write_records(
    folder: Path, clinics: Iterable[Clinic], on_top_of: str | None = None
) -> str:
    """Write the clinics' rows to one Parquet file per table, after the rows from the `on_top_of` folder if given."""
    clinics = list(clinics)
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = to_arrow_table(
            name, [row for clinic in clinics for row in clinic.rows[name]]
        )
        if on_top_of:
            base_table = pq.read_table(
                Path(on_top_of, f"{name}.parquet"), columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
