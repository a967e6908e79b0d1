"""Test each line list business rule against hand-computed results.

Each case uses a separate facility with the same IDs, so a single run also verifies isolation between facilities.
"""

from collections import defaultdict
from datetime import date

import pytest

from kintrace import ReportDates, codes, read_records
from kintrace.codes import NEGATIVE, POSITIVE, UNKNOWN
from kintrace.plans.line_list import contact_line_list
from tests.clinic import (
    COMMUNITY_SITE,
    CONTACT,
    INDEX,
    Clinic,
    parse_datetime,
    day,
    write_records,
)

DATES = ReportDates.through(date(2024, 6, 30))
UNLISTED_CODE = 1138
NOT_LISTED = None


def couple(us: str, **changes) -> Clinic:
    return Clinic(us).couple(**changes)


def family(index_age: int | None, contact_age: int | None) -> Clinic:
    birthdates = tuple(
        age and f"{2024 - age}-01-01" for age in (index_age, contact_age)
    )
    return couple(
        f"family aged {index_age} and {contact_age}",
        link=(INDEX, CONTACT, 3),
        born=birthdates,
    )


def allocated(us: str) -> Clinic:
    return couple(us).worker("w1").worker("w2", 91).allocate("2024-03-01", "w1")


def add_four_failed_visits(clinic: Clinic) -> Clinic:
    for visit_date, reason in (
        ("2024-02-10", 2024),
        ("2024-03-01", 2011),
        ("2024-03-01", 2011),
        ("2024-04-03", 1366),
    ):
        clinic.obs(CONTACT, 900001, visit_date, reason)
    return clinic


def make_clinic_with_second_index(us: str, kind: int = codes.PARTNER_LINK) -> Clinic:
    return couple(us).person(3).form(3, "2024-03-01").link(3, CONTACT, kind)


CASES = [
    (
        couple("nothing on file"),
        {
            "hivTestResult": None,
            "testOferred": None,
            "hivTestResultAfter": "",
            "indexAddress": "",
            "personContactName": "  ",
            "personIndexName": "  ",
            "personIndexAge": 30,
            "personContactAge": 28,
        },
    ),
    (couple("form in the last second", form_time="2024-06-30 23:59:59"), {}),
    (couple("form after the cutoff", form_time="2024-07-01"), NOT_LISTED),
    (
        couple("later form without a site").form(INDEX, "2024-03-01", site=None),
        NOT_LISTED,
    ),
    (
        couple("later form elsewhere").form(
            INDEX, "2024-03-01", site=None, location_id=2
        ),
        {},
    ),
    (
        couple("later form voided").form(INDEX, "2024-03-01", voided=1),
        {"data_aceita": parse_datetime("2024-02-01")},
    ),
    (
        couple("forms tied on time")
        .form(INDEX, "2024-03-01", tested="2024-01-20")
        .form(INDEX, "2024-03-01", COMMUNITY_SITE, tested="2024-01-10")
        .form(INDEX, "2024-03-01", UNLISTED_CODE, tested="2024-01-30"),
        {"data_testagem": parse_datetime("2024-01-20"), "local_teste": "Comunidade"},
    ),
    (Clinic("no default location", default_location="main").couple(), NOT_LISTED),
    (
        couple("contact is a", link=(CONTACT, INDEX, 21)),
        {"relacionamentoComIndice": "a-21"},
    ),
    (
        couple("contact is b", link=(INDEX, CONTACT, 21)),
        {"relacionamentoComIndice": "b-21"},
    ),
    (
        couple("linked to themselves", link=(INDEX, INDEX, 21)),
        {"conviventePersonId": INDEX},
    ),
    (couple("link of another type", link=(INDEX, CONTACT, 9)), NOT_LISTED),
    (couple("contact not registered", link=(INDEX, 99, 21)), NOT_LISTED),
    (couple("positive baseline").tested("2023-05-01", POSITIVE), NOT_LISTED),
    (
        couple("unknown baseline").tested("2023-05-01", UNKNOWN),
        {"hivTestResult": "Desconhecido"},
    ),
    (family(30, 10).tested("2023-05-01", NEGATIVE), NOT_LISTED),
    *[(family(*ages), {}) for ages in ((30, 14), (30, None), (14, 16))],
    *[
        (family(*ages), NOT_LISTED)
        for ages in ((30, 15), (15, 10), (14, 15), (14, None), (None, 10))
    ],
    (
        couple(
            "turns 15 on the day",
            link=(INDEX, CONTACT, 3),
            born=("1990-01-01", "2009-06-30"),
        ),
        NOT_LISTED,
    ),
    (
        couple(
            "turns 15 a day later",
            link=(INDEX, CONTACT, 3),
            born=("1990-01-01", "2009-07-01"),
        ),
        {},
    ),
    (
        couple("unreadable day hides a positive")
        .tested("2023-05-01", POSITIVE)
        .tested("2023-08-01", UNLISTED_CODE),
        {"hivTestResultId": None, "hivTestDate": None},
    ),
    (
        couple("readable test earlier that day")
        .tested("2023-08-01 08:00", NEGATIVE)
        .tested("2023-08-01 17:00", None),
        {"hivTestResultId": NEGATIVE, "hivTestDate": day("2023-08-01")},
    ),
    (
        couple("test on the first day").tested("2024-01-01", POSITIVE),
        {"hivTestResult": None, "hivTestResultAfter": "Positivo"},
    ),
    (
        couple("test on the eve").tested("2023-12-31 23:59:59", NEGATIVE),
        {
            "hivTestResult": "Negativo",
            "hivTestResultAfter": "",
            "hivTestDateAfter": None,
        },
    ),
    (
        couple("two offers on a day")
        .obs(CONTACT, codes.TEST_OFFERED, "2024-03-01 17:00", codes.YES)
        .obs(CONTACT, codes.TEST_OFFERED, "2024-03-01 08:00", 1066),
        {
            "testOferred": "Sim",
            "obsTesteOferedDate": parse_datetime("2024-03-01 17:00"),
        },
    ),
    (
        couple("offer unanswered").obs(CONTACT, codes.TEST_OFFERED, "2024-03-01"),
        {"testOferred": "Não"},
    ),
    (
        allocated("later allocation has a voided child")
        .allocate("2024-03-10", "w2", obs_id=50)
        .obs(INDEX, 900001, "2024-03-10", obs_group_id=50, voided=1),
        {
            "allocationDate": day("2024-03-01"),
            "allocatedToUserName": "w1",
            "allocatedToPersonName": "Field  Worker",
        },
    ),
    (
        allocated("allocation with a child names the day's worker")
        .allocate("2024-03-01 12:00", "w2", obs_id=50)
        .obs(INDEX, 900001, "2024-03-10", obs_group_id=50),
        {"allocatedToUserName": "w2"},
    ),
    (
        allocated("later allocation to a stranger").allocate("2024-03-10", "w1 "),
        {"allocationDate": None},
    ),
    (
        add_four_failed_visits(allocated("reasons since allocation")),
        {"notFoundReason": "Viajou,Óbito"},
    ),
    (
        add_four_failed_visits(couple("reasons without allocation")),
        {"notFoundReason": None},
    ),
    (
        couple("treatment start is the index patient's, as last recorded")
        .obs(
            INDEX,
            codes.TREATMENT_START,
            "2023-01-01",
            value_datetime=parse_datetime("2022-12-01"),
        )
        .obs(
            INDEX,
            codes.TREATMENT_START,
            "2023-02-01",
            value_datetime=parse_datetime("2022-06-01 10:00"),
        )
        .obs(
            CONTACT,
            codes.TREATMENT_START,
            "2024-03-01",
            value_datetime=parse_datetime("2024-03-01"),
        ),
        {"artStartDate": day("2022-06-01")},
    ),
    (
        couple("newest name voided")
        .add("person_name", person_id=CONTACT, given_name="Old")
        .add("person_name", person_id=CONTACT, given_name="Current", family_name="Name")
        .add("person_name", person_id=CONTACT, given_name="Voided", voided=1),
        {"personContactName": "Current  Name"},
    ),
    (
        couple("partial address").add(
            "person_address", person_id=INDEX, address1="Rua", address6=""
        ),
        {"indexAddress": "; Rua"},
    ),
    (make_clinic_with_second_index("newer index patient").enrol(3), {"patient_id": 3}),
    (
        make_clinic_with_second_index("newer index patient not enrolled"),
        {"patient_id": INDEX},
    ),
    (
        make_clinic_with_second_index(
            "newer index patient's link does not qualify", kind=6
        ).enrol(3),
        {"patient_id": INDEX},
    ),
    (
        couple("blank phone").add(
            "person_attribute", person_id=INDEX, person_attribute_type_id=9, value="  "
        ),
        {"telefone": None},
    ),
]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    return read_records(
        spark,
        write_records(
            tmp_path_factory.mktemp("rules"), [clinic for clinic, _ in CASES]
        ),
    )


@pytest.fixture(scope="module")
def rows_of(records):
    rows_by_facility = defaultdict(list)
    for row in contact_line_list(records, DATES).collect():
        rows_by_facility[row.us].append(row)
    return rows_by_facility


@pytest.mark.parametrize(
    ("clinic", "expected"), CASES, ids=[clinic.us for clinic, _ in CASES]
)
def test_line_list_rule(rows_of, clinic, expected):
    if expected is NOT_LISTED:
        assert rows_of[clinic.us] == []
    else:
        (row,) = rows_of[clinic.us]
        assert {column: row[column] for column in expected} == expected


def test_repartitioned_facility_subset_matches_full_run(records, rows_of, as_if_large):
    facility_subset = [clinic.us for clinic, _ in CASES[::2]]
    repartitioned = records.replacing(
        obs=records.obs.repartition(5), encounter=records.encounter.repartition(3)
    )
    subset_rows = contact_line_list(
        repartitioned.of_facilities(facility_subset), DATES
    ).collect()
    assert sorted(subset_rows, key=lambda row: row.us) == [
        row for us in sorted(facility_subset) for row in rows_of[us]
    ]


def test_loose_text_keys_ignore_case_and_padding(records):
    row_by_facility = {
        row.us: row
        for row in contact_line_list(records.with_loose_text_keys(), DATES).collect()
    }
    assert "no default location" in row_by_facility
    assert row_by_facility["later allocation to a stranger"].allocationDate == day(
        "2024-03-10"
    )
