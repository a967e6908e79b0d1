"""Whole results of the named queries on a few tiny facilities, worked out by hand from what each is meant to say.

Unless a query says otherwise, the window is 2024-01-01 through 2025-02-28.
"""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from kintrace import codes
from kintrace.catalogue import discover_queries
from kintrace.codes import NEGATIVE, POSITIVE, YES
from tests.clinic import COMMUNITY_SITE, Clinic, parse_datetime, day, write_records

HIV_TEST_CODE = codes.HIV_TESTS[0]
MONTHS = [*[f"2024-{month:02}" for month in range(1, 13)], "2025-01", "2025-02"]
PERIODS = [month.replace("-", "") for month in MONTHS]


def add_locators(
    clinic: Clinic, patient: int, card: str, neighbourhood: str, phone: str
) -> None:
    clinic.add("patient_identifier", patient_id=patient, identifier=card)
    clinic.add("person_address", person_id=patient, address6=neighbourhood)
    clinic.add(
        "person_attribute",
        person_id=patient,
        person_attribute_type_id=codes.PHONE_ATTRIBUTE,
        value=phone,
    )


def programme() -> list[Clinic]:
    """Facility a lists contacts 11 and 12 under patient 1, and 14 and 15 under patient 2. Facility b lists one."""
    a = Clinic("a").worker("w1").worker("w2", 91)
    a.person(1).enrol(1).enrol(1, "2024-06-01").form(1, "2024-02-01").allocate(
        "2024-03-20", "w1", 1
    )
    a.person(2).enrol(2, "2025-02-28 23:59").form(2, "2024-04-01", COMMUNITY_SITE)
    a.allocate("2024-03-01", "w1", 2).allocate("2024-03-21 15:00", "w2", 2)
    a.person(3).enrol(3).form(3, "2024-01-15").allocate(
        "2024-01-31", " W1", 3
    ).allocate("2024-02-02", None, 3)
    for patient, service in ((1, 5271), (1, 1597), (3, 1597)):
        a.obs(
            patient, codes.ORIGIN_SERVICE, "2024-02-01", service, encounter_id=patient
        )
    a.add("patient_identifier", patient_id=1, identifier="superseded 1")
    add_locators(a, 1, "AB-12", "São José", "  ")
    a.add("patient_identifier", patient_id=1, identifier="voided 1", voided=1)
    add_locators(a, 2, "pendente", "SAO  JOSE", "9" * 51)
    a.person(4).form(4, "2024-01-10").person(18).link(4, 18)
    a.person(5).enrol(5).enrol(6).person(7).enrol(7).form(7, "2024-01-01").form(
        7, "2025-02-28 23:59", site=None
    )
    a.person(8).enrol(8).form(8, "2024-01-01", location_id=2).person(
        9, patient_voided=1
    ).enrol(9)

    a.person(11, "2000-02-29", gender="f ").link(1, 11)
    a.tested("2023-12-31 23:59", NEGATIVE, 11).tested("2024-03-30", POSITIVE, 11)
    a.obs(11, codes.TEST_OFFERED, "2024-03-25 10:00", YES)
    a.obs(11, codes.TEST_ACCEPTED, "2024-03-25 09:00", 1066).obs(
        11, codes.TEST_ACCEPTED, "2024-03-25 09:00", YES
    )
    for time, card in (
        ("2025-02-28 23:59", "ab12"),
        ("2025-03-01", "too late"),
        ("2024-04-01", "older"),
    ):
        a.obs(11, codes.CARD_NUMBER, time, value_text=card)
    for referral in ("Hospital", "  "):
        a.obs(11, codes.REFERRAL, "2024-04-01", value_text=referral)
    a.obs(
        11,
        codes.TREATMENT_START,
        "2024-04-02",
        value_datetime=parse_datetime("2024-03-30"),
    )
    a.person(12, "2020-02-28", gender="M").link(1, 12, 3).tested(
        "2024-03-30", NEGATIVE, 12
    )
    for time, reason in (
        ("2023-12-31", 1366),
        ("2024-03-20", 2011),
        ("2024-03-21", None),
        ("2024-03-21", 2024),
    ):
        a.obs(12, codes.NOT_FOUND, time, reason)
    a.obs(12, codes.REFERRAL, "2023-12-31 23:59", value_text="too early")
    a.person(13, "2010-02-28").link(1, 13, 3).tested("2024-03-20 23:59", None, 13)
    a.obs(13, codes.NOT_FOUND, "2025-02-28 23:59")
    a.person(14, None).link(1, 14).link(14, 1, 6).link(14, 2).obs(
        14, codes.TEST_ACCEPTED, "2024-05-01", YES
    )
    a.tested("2023-01-01", POSITIVE, 14).tested("2023-06-01", NEGATIVE, 14)
    a.person(15, "1975-02-28", gender="U").link(2, 15)
    a.obs(
        15,
        HIV_TEST_CODE,
        "2024-03-10",
        NEGATIVE,
        date_created=parse_datetime("2025-03-01"),
    )
    a.obs(15, codes.TEST_ACCEPTED, "2024-01-01")
    a.person(16).link(2, 16).tested("2023-05-05", POSITIVE, 16).tested(
        "2024-03-21", POSITIVE, 16
    ).link(2, 17)

    b = Clinic("b", districts=[None]).couple().tested("2024-11-30", NEGATIVE)
    b.obs(2, codes.TEST_OFFERED, "2024-11-30", YES).obs(
        2, codes.TEST_ACCEPTED, "2024-11-30", YES
    )
    add_locators(b, 1, "7", "Centro", "é" * 50)
    return [a, b]


def logbook() -> list[Clinic]:
    """Nine observations of facility a, entered on 2, 7, 13, 15 and 16 January. Its person 9 exists only in B."""
    a = (
        Clinic("a")
        .person(1, "2024-01-02")
        .form(1, "2024-01-02")
        .form(1, "2024-01-02")
        .form(1, "2024-01-02", site=None)
    )
    a.form(9, "2024-01-07", site=77, tested="2024-01-08", voided=1)
    a.obs(
        1,
        HIV_TEST_CODE,
        "2024-01-01",
        POSITIVE,
        date_created=parse_datetime("2024-01-13"),
    )
    for answer, entered, parent in (
        (NEGATIVE, 15, None),
        (NEGATIVE, 16, 6),
        (POSITIVE, 7, 99),
        (None, 13, None),
    ):
        a.obs(
            1,
            HIV_TEST_CODE,
            "2024-01-08 10:00",
            answer,
            date_created=parse_datetime(f"2024-01-{entered:02} 23:00"),
            obs_group_id=parent,
        )
    return [a, Clinic("B").person(9).obs(9, 900001, "2024-01-01", voided=1)]


def register() -> list[Clinic]:
    clinics = {us: Clinic(us) for us in "ab"}
    for us, person, given, family, born, cards in (
        ("a", 1, "José", "Mabote", "1990-05-05", ["x-1"]),
        ("a", 2, "JOSE ", "Mabote", "1990-05-05", ["000", "z3"]),
        ("b", 1, "Jose", "Mabota", "1990-05-05", ["X 1", "y2"]),
        ("b", 2, "Jose", "Mabote", None, ["Y/2"]),
        ("b", 3, "Ana", "Li", "1990-05-05", [None]),
        ("b", 4, "Ana", "Li", "1990-05-05", ["000"]),
    ):
        clinics[us].person(person, born).add(
            "person_name", person_id=person, given_name=given, family_name=family
        )
        for card in cards:
            clinics[us].add("patient_identifier", patient_id=person, identifier=card)
    clinics["b"].add("patient_identifier", patient_id=3, identifier="z3", voided=1)
    return list(clinics.values())


def past_quarter() -> list[Clinic]:
    """Something on either side of each date: start 21 March, cutoff 20 June, monitoring 20 and ages 30 September."""
    a = Clinic("a").worker("w1").person(1, "1994-09-30").enrol(1, "2024-03-21")
    a.form(1, "2024-06-20 23:59").form(1, "2024-06-21").allocate(
        "2024-09-20", "w1"
    ).allocate("2024-09-21", "w1")
    a.person(2).link(1, 2).tested("2024-03-20", NEGATIVE).tested("2024-03-21", POSITIVE)
    a.tested("2024-09-20", POSITIVE).tested("2024-09-21", NEGATIVE).person(
        3, "2009-09-30"
    ).link(1, 3, 3)
    for patient, enrolled in ((4, "2024-06-21"), (6, "2024-03-20")):
        a.person(patient).enrol(patient, enrolled).form(patient, "2024-04-01")
        a.person(patient + 1).link(patient, patient + 1)
    return [a]


def get_first_sampled_contact(*contacts: int) -> int:
    return min(
        contacts,
        key=lambda contact: hashlib.sha256(f"audit|a|{contact}".encode()).hexdigest(),
    )


PROGRAMME_EXPECTED = {
    "contact_line_list": [
        ("a", 11, "UATS", "AB-12", "Sim", "ab12", "  "),
        ("a", 12, "UATS", "AB-12", None, None, None),
        ("a", 14, None, "pendente", "Sim", None, None),
        ("a", 15, None, "pendente", "Não", None, None),
        ("b", 2, None, "7", "Sim", None, None),
    ],
    "latest_not_found": [
        ("a", 12, parse_datetime("2024-03-21"), 2024, "Endereço errado", 2),
        ("a", 13, parse_datetime("2025-02-28 23:59"), None, None, 1),
    ],
    "testing_cascade": [
        ("period", "north", "a", "202403", 2, 1, 2, 1, 1, 2, 1, 1 / 2),
        ("period", "north", "a", "202404", 2, 1, 2, 0, 1, 1, 0, 0),
        ("period", None, "b", None, 1, 1, 0, 1, 1, 1, 0, 0),
        ("facility", "north", "a", None, 4, 2, 4, 1, 2, 3, 1, 1 / 3),
        ("facility", None, "b", None, 1, 1, 0, 1, 1, 1, 0, 0),
        ("district", "north", None, None, 4, 2, 4, 1, 2, 3, 1, 1 / 3),
        ("district", None, None, None, 1, 1, 0, 1, 1, 1, 0, 0),
        ("total", None, None, None, 5, 3, 4, 2, 3, 4, 1, 1 / 4),
    ],
    "positivity_by_group": [
        *[
            (link, "F", band, 1, 1, 1)
            for link in ("partner", "all")
            for band in ("15-24", "all")
        ],
        *[(link, "all", "15-24", 1, 1, 1) for link in ("partner", "all")],
        *[
            (link, "M", band, 1, 0, 0)
            for link in ("family", "all")
            for band in ("5-14", "all")
        ],
        *[(link, "all", "5-14", 1, 0, 0) for link in ("family", "all")],
        *[
            (link, sex, "25-49", 1, 0, 0)
            for link in ("partner", "all")
            for sex in ("unknown", "all")
        ],
        *[
            (link, sex, "50+", 1, 0, 0)
            for link in ("partner", "all")
            for sex in ("unknown", "all")
        ],
        *[(link, "unknown", "all", 2, 0, 0) for link in ("partner", "all")],
        ("partner", "all", "all", 3, 1, 1 / 3),
        ("family", "all", "all", 1, 0, 0),
        ("all", "all", "all", 4, 1, 1 / 4),
    ],
    "not_found_breakdown": [
        ("north", "Viajou", 1, 1, 4, 1 / 4),
        ("north", "Endereço errado", 1, 1, 4, 1 / 4),
    ],
    "neighbourhood_hotspots": [("north", "saojose", 1, 3, 1, 1 / 3)],
    "treatment_linkage": [
        ("a", 11, day("2024-03-30"), False, True, day("2024-03-30"), 0, "started")
    ],
    "time_to_test_curve": [("a", 10, 3, 2, 1 / 3)],
    "index_case_roster": [
        ("a", 1, day("2024-02-01"), parse_datetime("2024-02-01"), 4, 3, 2),
        ("a", 2, day("2025-02-28"), parse_datetime("2024-04-01"), 4, 2, 2),
        ("a", 3, day("2024-02-01"), parse_datetime("2024-01-15"), 0, 0, 0),
        ("b", 1, day("2024-02-01"), parse_datetime("2024-02-01"), 1, 1, 1),
    ],
    "origin_service_yield": [
        ("UATS", "Unidade Sanitária", 2, 1, 2, 2, 1, 1 / 2),
        (None, "Comunidade", 1, 0, 2, 1, 0, 0),
        (None, "Unidade Sanitária", 1, 0, 1, 1, 0, 0),
    ],
    "eligibility_attrition": [("a", 8, 7, 6, 5, 4), ("b", 1, 1, 1, 1, 1)],
    "shared_contacts": [
        (
            "a",
            14,
            2,
            2,
            parse_datetime("2024-02-01"),
            parse_datetime("2024-04-01"),
            "6,21",
        )
    ],
    "worker_caseloads": [
        ("a", "w1", 1, 2, 1, 2, 1, 1, 1, 1),
        ("a", "w2", 1, 2, 0, 1, 0, 0, 1 / 2, 2),
    ],
    "tests_credited_to_workers": [("a", "w1", 3, 1, 3), ("a", "w2", 1, 1, 1)],
    "seroconversions": [
        ("a", 11, day("2023-12-31"), day("2024-03-30"), 90, day("2024-02-14"), 1)
    ],
    "partner_retests_due": [
        ("a", 15, 1, day("2024-03-10"), day("2024-06-08"), 265),
        ("b", 2, 1, day("2024-11-30"), day("2025-02-28"), 0),
    ],
    "period_close_backfill": [
        *[("a", day(f"{month}-20"), 1, 2, 0, 0) for month in MONTHS[:2]],
        ("a", day("2024-03-20"), 1, 3, 0, 1),
        *[("a", day(f"{month}-20"), 2, 3, 0, 1) for month in MONTHS[3:]],
        *[("b", day(f"{month}-20"), 0, 1, 0, 0) for month in MONTHS[11:]],
    ],
    "period_restatement": [("a", 4, 2, 1, 4, 3, 1), ("b", 1, 1, 0, 1, 1, 0)],
    "period_activity_trend": [
        ("a", "202401", 0, None, 0, 0),
        ("a", "202402", 1, 1, 1, 1 / 2),
        ("a", "202403", 3, 2, 4, 4 / 3),
        ("a", "202404", 1, -2, 5, 5 / 3),
        ("a", "202405", 0, -1, 5, 4 / 3),
        ("a", "202406", 0, 0, 5, 1 / 3),
        *[("a", period, 0, 0, 5, 0) for period in PERIODS[6:]],
        ("b", "202401", 0, None, 0, 0),
        *[("b", period, 0, 0, 0, 0) for period in PERIODS[1:]],
    ],
    "report_width_violations": [
        ("a", 14, "telefone", 50, 51),
        ("a", 15, "telefone", 50, 51),
    ],
    "cascade_inconsistencies": [
        ("a", 11, "accepted_before_offer", 1),
        ("a", 12, "tested_without_acceptance", 1),
        ("a", 14, "accepted_without_offer", 2),
        ("a", 15, "tested_without_acceptance", 2),
        ("a", 15, "tested_before_allocation", 2),
    ],
    "chart_audit_sample": [
        ("a", 11, 1, "Positivo", 1, 1, 1),
        (
            "a",
            get_first_sampled_contact(12, 15),
            {12: 1, 15: 2}[get_first_sampled_contact(12, 15)],
            "Negativo",
            2,
            1,
            2,
        ),
        ("a", 14, 2, "", 1, 1, 1),
        ("b", 2, 1, "Negativo", 1, 1, 1),
    ],
    "untraced_enrolments": [
        ("a", 5, day("2024-02-01"), "no_index_form"),
        ("a", 6, day("2024-02-01"), "not_a_patient"),
        ("a", 7, day("2024-02-01"), "latest_form_lacks_site"),
        ("a", 8, day("2024-02-01"), "form_at_other_location"),
        ("a", 9, day("2024-02-01"), "patient_voided"),
    ],
    "unknown_worker_ids": [
        ("a", " W1", 1, 1, day("2024-01-31"), "w1"),
        ("a", None, 1, 1, day("2024-02-02"), None),
    ],
    "locator_gaps": [
        ("a", 1, day("2024-02-01"), "phone"),
        ("a", 2, day("2025-02-28"), "card"),
        ("a", 3, day("2024-02-01"), "address,card,phone"),
    ],
    "unlisted_contacts": [
        ("a", 13, "ages_do_not_fit"),
        ("a", 16, "status_already_known"),
        ("a", 17, "not_registered"),
        ("a", 18, "index_not_enrolled"),
    ],
    "listed_known_positives": [
        ("a", 14, 2, parse_datetime("2023-01-01"), "Negativo", day("2023-06-01"))
    ],
    "undecided_family_contacts": [("a", 1, 13, 31, 15, "contact_at_age_limit")],
    "stream_followup_snapshot": [
        (
            "a",
            11,
            "Sim",
            parse_datetime("2024-03-25 10:00"),
            "Sim",
            parse_datetime("2024-03-25 09:00"),
            "ab12",
            "  ",
            day("2024-03-30"),
        ),
        ("a", 14, None, None, "Sim", parse_datetime("2024-05-01"), None, None, None),
        ("a", 15, None, None, "Não", parse_datetime("2024-01-01"), None, None, None),
        (
            "b",
            2,
            "Sim",
            parse_datetime("2024-11-30"),
            "Sim",
            parse_datetime("2024-11-30"),
            None,
            None,
            None,
        ),
    ],
    "stream_positive_contact_alerts": [
        ("a", 1, 11, parse_datetime("2024-03-30"), True),
        ("a", 2, 16, parse_datetime("2024-03-21"), True),
    ],
}
LOGBOOK_EXPECTED = {
    "index_form_pivot": [
        ("a", 1, 1, parse_datetime("2024-01-02"), 21154, None, None, 1),
        ("a", 2, 1, parse_datetime("2024-01-02"), 21154, None, None, 1),
        ("a", 3, 1, parse_datetime("2024-01-02"), None, None, None, 0),
    ],
    "obs_validation": [
        ("a", 3, "unlisted_answer", codes.TEST_SITE),
        ("a", 3, "voided_encounter", codes.TEST_SITE),
        ("a", 4, "future_value", codes.TEST_DATE),
        ("a", 4, "voided_encounter", codes.TEST_DATE),
        ("a", 5, "before_birth", HIV_TEST_CODE),
        ("a", 8, "observed_after_entry", HIV_TEST_CODE),
        ("a", 9, "missing_value", HIV_TEST_CODE),
    ],
    "same_day_conflicts": [("a", 1, "test", day("2024-01-08"), 3, "664,703", POSITIVE)],
    "resubmitted_forms": [("a", 2, 1, 1, 2)],
    "orphan_references": [
        ("a", "obs.person_id", 9, 2, 1),
        ("a", "encounter.patient_id", 4, 1, 1),
        ("a", "obs.encounter_id", 4, 0, 0),
        ("a", "obs.obs_group_id", 2, 1, 1),
        ("B", "obs.person_id", 1, 0, 0),
    ],
    "facility_entry_gaps": [("a", day("2024-01-08"), day("2024-01-12"), 5, 3)],
    "obs_warehouse_keys": [
        ("B", 1, 1, 1, None),
        *[("a", obs, obs + 1, 2, None) for obs in (1, 2, 5, 6, 8, 9)],
        ("a", 3, 4, None, None),
        ("a", 4, 5, None, None),
        ("a", 7, 8, 2, 7),
    ],
    "stream_daily_test_counts": [
        ("a", day("2024-01-01"), 1, 1, 0, 1),
        ("a", day("2024-01-08"), 4, 1, 2, 1),
    ],
    "stream_distinct_observations": [
        ("a", 1, HIV_TEST_CODE, parse_datetime("2024-01-01"), POSITIVE, 5),
        ("a", 1, HIV_TEST_CODE, parse_datetime("2024-01-08 10:00"), NEGATIVE, 6),
        ("a", 1, HIV_TEST_CODE, parse_datetime("2024-01-08 10:00"), POSITIVE, 8),
        ("a", 1, HIV_TEST_CODE, parse_datetime("2024-01-08 10:00"), None, 9),
    ],
}
REGISTER_EXPECTED = {
    "cross_facility_identities": [
        ("a", 1, "a", 1, 3, 2),
        ("b", 1, "a", 1, 3, 2),
        ("b", 2, "a", 1, 3, 2),
        ("a", 2, "a", 2, 1, 1),
    ],
    "duplicate_person_candidates": [
        ("a", 1, "a", 2, day("1990-05-05"), 0),
        ("a", 1, "b", 1, day("1990-05-05"), 1),
        ("a", 2, "b", 1, day("1990-05-05"), 1),
    ],
}
PAST_QUARTER_EXPECTED = {
    "line_list_past_period": [
        (
            2,
            parse_datetime("2024-06-20 23:59"),
            day("2024-03-20"),
            day("2024-09-20"),
            day("2024-09-20"),
            30,
        )
    ]
}

EXAMPLES = {
    programme: PROGRAMME_EXPECTED,
    logbook: LOGBOOK_EXPECTED,
    register: REGISTER_EXPECTED,
    past_quarter: PAST_QUARTER_EXPECTED,
}
EXPECTED = {
    name: rows for results in EXAMPLES.values() for name, rows in results.items()
}
# Of the two wide results, these columns are spelled out.
COLUMNS = {
    "contact_line_list": "us conviventePersonId indexOrigemCi nidIndex testAccepted nidContact referredHFName",
    "line_list_past_period": "personContactId data_aceita hivTestDate allocationDate hivTestDateAfter personIndexAge",
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The selected queries' rows, as futures. They run ahead, a few at a time, since each is small."""
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def compute(name: str, folder: str) -> list:
        return (
            discover_queries()[name](spark, folder)
            .select(COLUMNS.get(name, "*").split())
            .collect()
        )

    pool, running = ThreadPoolExecutor(4), {}
    for clinics, names in EXAMPLES.items():
        folder = write_records(tmp_path_factory.mktemp(clinics.__name__), clinics())
        running |= {
            name: pool.submit(compute, name, folder)
            for name in names
            if name in selected
        }
    yield running
    pool.shutdown(cancel_futures=True)


def count_rounded_rows(rows: list) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_gives_the_rows_worked_out_by_hand(results, name):
    assert count_rounded_rows(results[name].result()) == count_rounded_rows(
        EXPECTED[name]
    )
