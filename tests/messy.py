"""Randomly generated facility data. Small value pools make ties, boundary cases and missing values frequent.

All data is synthetic, including the deliberately malformed text.
"""

from random import Random

from kintrace import codes
from tests.clinic import Clinic, parse_datetime

NUM_PEOPLE = 70
BOUNDARY_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-20",
    "2024-01-21",
    "2024-01-31",
    "2025-02-28",
    "2025-03-01",
]
OTHER_DAYS = [
    "1969-12-25",
    "2023-06-01",
    "2024-01-15",
    "2024-03-21",
    "2024-06-20",
    "2024-10-20",
    "2025-01-29",
]
TIMES = ["00:00:00", "00:00:00", "08:00:00", "23:59:59.999999"]
BIRTHDAYS = [
    None,
    "1900-01-01",
    "1990-01-01",
    "1990-01-01",
    "2008-02-29",
    "2010-02-28",
    "2015-05-05",
    "2027-03-01",
]
NAMES = [
    None,
    "",
    " ",
    "Amélia",
    "AMELIA",
    "Amélia",
    "Amelio",
    "Cossa",
    "Cosa",
    "d'Orzim ",
    "AmÃ©lia",
    "x" * 160,
]
TEXTS = [
    None,
    "",
    "  ",
    "\t",
    'a "quoted", \\ text\r\nin two lines',
    "Z1/01",
    "z1-01",
    "Z2/02",
    "0000",
    "𝒜" * 51,
]
WORKERS = ["w-1", "w-1", "w-2", "w-3", "W-1 ", "", "nobody"]
RESULTS = [codes.POSITIVE, codes.NEGATIVE, codes.NEGATIVE, codes.UNKNOWN, 1138, None]
ANSWERS = {
    **dict.fromkeys(codes.HIV_TESTS, RESULTS),
    **dict.fromkeys(
        (codes.TEST_OFFERED, codes.TEST_ACCEPTED), [codes.YES, codes.YES, 1066, None]
    ),
    **dict.fromkeys((codes.NOT_FOUND, 900001), [*codes.NOT_FOUND_LABELS, 7, None]),
    **dict.fromkeys((codes.CARD_NUMBER, codes.REFERRAL, codes.TREATMENT_START), [None]),
}
FORM_ANSWERS = {
    codes.TEST_SITE: [*codes.SITE_LABELS] * 4 + [7, None],
    codes.ORIGIN_SERVICE: [1597, 5271, 7, None],
    codes.TEST_DATE: [None],
}


class MessyClinic(Clinic):
    def __init__(self, us: str, seed: int, **settings: object):
        super().__init__(us, **settings)
        self.random = Random(seed)
        self.pick = self.random.choice
        facility = self.rows["facility"][0]
        facility["relationship_types"] += [
            (codes.PARTNER_LINK, None, "again"),
            (None, "x", "y"),
            None,
        ]
        facility["locations"] += [(7, "Main"), (None, "Main"), (0, None), None]
        facility["encounter_types"] += [
            facility["encounter_types"][0],
            (3, codes.INDEX_FORM_UUID),
            None,
        ]
        facility["properties"] += [(codes.DEFAULT_LOCATION_PROPERTY, None), None]
        for person_id in range(1, NUM_PEOPLE - 3):
            gender = self.pick(["F", "M", "f", "M ", "", None])
            self.person(
                person_id,
                self.pick(BIRTHDAYS),
                gender=gender,
                patient_voided=self.pick([0] * 8 + [1, None]),
            )
        for user_id, system_id in enumerate(WORKERS[:-2]):
            username = self.pick([None, "", f"user{user_id}", f"user{user_id}"])
            self.add(
                "user_account",
                user_id=user_id,
                system_id=system_id,
                username=username,
                person_id=self.someone(),
            )
        for _ in range(NUM_PEOPLE * 2):
            self.add_details()
            self.add_form()
        for _ in range(NUM_PEOPLE * 14):
            self.add_visit()

    def someone(self) -> int:
        return 1 if self.random.random() < 0.1 else self.random.randint(1, NUM_PEOPLE)

    def sometime(self) -> str:
        return f"{self.pick(BOUNDARY_DAYS + OTHER_DAYS)} {self.pick(TIMES)}"

    def maybe_voided(self) -> dict:
        return {
            "voided": self.pick([0] * 10 + [1, 2]),
            "date_voided": self.pick([None, parse_datetime(self.sometime())]),
        }

    def add_details(self) -> None:
        name = {
            field: self.pick(NAMES)
            for field in ("given_name", "middle_name", "family_name")
        }
        address = {
            field: self.pick(NAMES) for field in ("address1", "address5", "address6")
        }
        identifier = self.pick(
            [*TEXTS[:3], "0000"] + [f"z{self.random.randint(1, 150)}/01"] * 3
        )
        phone = {
            "person_attribute_type_id": self.pick([codes.PHONE_ATTRIBUTE, 2]),
            "value": self.pick(TEXTS),
        }
        enrolled_at = self.pick([None] + [parse_datetime(self.sometime())] * 5)
        self.add("person_name", person_id=self.someone(), **name, **self.maybe_voided())
        self.add(
            "person_address",
            person_id=self.pick([None] + [self.someone()] * 5),
            **address,
            **self.maybe_voided(),
        )
        self.add(
            "patient_identifier",
            patient_id=self.someone(),
            identifier=identifier,
            **self.maybe_voided(),
        )
        self.add(
            "person_attribute", person_id=self.someone(), **phone, **self.maybe_voided()
        )
        self.add(
            "cohort_member",
            patient_id=self.someone(),
            cohort_id=self.pick([8, 8, 8, 3]),
            date_created=enrolled_at,
        )
        self.link(
            self.someone(),
            self.someone(),
            self.pick([*codes.TRACED_LINKS, 21, 21, 21, 9, 77]),
        )

    def add_form(self) -> None:
        patient_id = self.someone()
        encounter_time = self.sometime()
        encounter_fields = {
            "encounter_type": self.pick([1, 1, 1, 2, 3]),
            "location_id": self.pick([1] * 6 + [7, None]),
        }
        answers = [(concept, self.pick(pool)) for concept, pool in FORM_ANSWERS.items()]
        for _ in range(self.pick([1, 1, 2, 3])):
            self.form(
                patient_id,
                encounter_time,
                site=None,
                **encounter_fields,
                **self.maybe_voided(),
            )
            extra_answers = [
                (concept, self.pick(pool))
                for concept, pool in FORM_ANSWERS.items()
                if self.random.random() < 0.2
            ]
            for concept, answer in answers + extra_answers:
                tested_at = (
                    self.pick(
                        [
                            None,
                            parse_datetime(encounter_time),
                            parse_datetime("2044-01-01"),
                        ]
                    )
                    if concept == codes.TEST_DATE
                    else None
                )
                obs_fields = {
                    "encounter_id": len(self.rows["encounter"]),
                    "value_datetime": tested_at,
                }
                self.obs(
                    patient_id,
                    concept,
                    encounter_time,
                    answer,
                    **obs_fields,
                    **self.maybe_voided(),
                )

    def add_visit(self) -> None:
        next_id = len(self.rows["obs"]) + 1
        parent_id = self.pick(
            [None] * 10 + [next_id + self.random.randint(-2, 1)] * 4 + [10**12]
        )
        common_fields = {
            "obs_group_id": parent_id,
            "date_created": parse_datetime(self.sometime()),
            **self.maybe_voided(),
        }
        if self.random.random() < 0.25:
            allocation_fields = {
                "comments": self.pick([None] * 8 + [""]),
                "encounter_id": self.pick([None] * 8 + [1]),
            }
            self.allocate(
                self.sometime(),
                self.pick([*WORKERS, None]),
                self.someone(),
                **allocation_fields,
                **common_fields,
            )
        else:
            concept = self.pick(list(ANSWERS))
            value_fields = {
                "value_text": self.pick(TEXTS),
                "value_datetime": self.pick([None, parse_datetime(self.sometime())]),
            }
            self.obs(
                self.someone(),
                concept,
                self.sometime(),
                self.pick(ANSWERS[concept]),
                **value_fields,
                **common_fields,
            )


def make_messy_clinics(seed: int = 0) -> list[Clinic]:
    """Build three regular facilities, one with no lookup data and one missing from the facility table."""
    names = ["007", "Messy", "são/josé=1", "bare", "unlisted"]
    clinics = [MessyClinic(us, seed * 10 + n) for n, us in enumerate(names)]
    clinics[3].rows["facility"] = [{"us": "bare"}]
    clinics[4].rows["facility"] = []
    return clinics
