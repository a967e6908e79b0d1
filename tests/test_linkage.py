"""Test probabilistic record linkage on a synthetic population with known ground truth."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from kintrace import codes, read_records
from kintrace.identity.linkage import (
    FIELDS,
    Linkage,
    _pair_classes,
    _build_block_classes,
)
from kintrace.identity.match_model import group_size_confidence
from kintrace.plans.people import NAME_PARTS
from tests.clinic import Clinic, write_records
from tests.comparison import collect_row_counts, count_shuffled_rows, table

HUMANS, REGISTERED_AGAIN = 700, 150


@pytest.fixture(scope="module")
def registrations():
    """Map each record key to its true entity ID and field values, some of which are missing or incorrect."""
    rng = Random(11)
    names = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(150)]

    def generate_value(field: str) -> str:
        if field == "birthdate":
            return str(date(1960, 1, 1) + timedelta(rng.randrange(20_000)))
        return (
            rng.choice(names)
            if field in NAME_PARTS
            else str(rng.randrange(10**8, 10**9))
        )

    def add_noise(field: str, value: str) -> str | None:
        return rng.choices([value, generate_value(field), None], [80, 5, 15])[0]

    entities = [
        {field: generate_value(field) for field in FIELDS} for _ in range(HUMANS)
    ]
    entity_ids = [*range(HUMANS), *rng.choices(range(HUMANS), k=REGISTERED_AGAIN)]
    return {
        (rng.choice("ab"), person_id): (
            entity_id,
            {f: add_noise(f, value) for f, value in entities[entity_id].items()},
        )
        for person_id, entity_id in enumerate(entity_ids)
    }


@pytest.fixture(scope="module")
def clinics(registrations):
    clinics = {us: Clinic(us) for us in "ab"}
    for (us, person_id), (_, values) in registrations.items():
        format_name = str.upper if person_id % 2 else " {}".format
        names = {
            part: values[part] and format_name(values[part]) for part in NAME_PARTS
        }
        clinic = (
            clinics[us]
            .person(person_id, values["birthdate"])
            .add("person_name", person_id=person_id, **names)
        )
        clinic.add("person_address", person_id=person_id, address1=values["address"])
        clinic.add(
            "patient_identifier", patient_id=person_id, identifier=values["card"]
        )
        phone = values["phone"] and f"+{values['phone']} (call after {person_id})"
        clinic.add(
            "person_attribute",
            person_id=person_id,
            person_attribute_type_id=codes.PHONE_ATTRIBUTE,
            value=phone,
        )
    return list(clinics.values())


@pytest.fixture(scope="module")
def linkage(spark, clinics, tmp_path_factory):
    return Linkage(
        read_records(spark, write_records(tmp_path_factory.mktemp("linkage"), clinics))
    )


@pytest.fixture(scope="module")
def patterns(registrations):
    """Compute the agreement pattern of every record pair by brute force."""

    def compare_records(left_key: tuple, right_key: tuple) -> tuple[int, int]:
        (_, a), (_, b) = registrations[left_key], registrations[right_key]
        comparisons = [
            (1 << bit, a[field] == b[field])
            for bit, field in enumerate(FIELDS)
            if a[field] and b[field]
        ]
        return sum(bit for bit, agrees in comparisons if agrees), sum(
            bit for bit, _ in comparisons
        )

    return {
        pair: compare_records(*pair) for pair in combinations(sorted(registrations), 2)
    }


@pytest.fixture(scope="module")
def masters(linkage):
    return {
        (row.us, row.person_id): (row.master_us, row.master_person_id)
        for row in linkage.identities().collect()
    }


def get_within_group_pairs(group_by_record: dict) -> set:
    groups = defaultdict(list)
    for record in sorted(group_by_record):
        groups[group_by_record[record]].append(record)
    return {pair for members in groups.values() for pair in combinations(members, 2)}


def test_pattern_counts_match_brute_force_comparison(linkage, patterns):
    assert {
        pattern: n for pattern, n in linkage.pairs_per_pattern.items() if n
    } == Counter(patterns.values())


def test_identities_match_brute_force_scoring(
    linkage, patterns, registrations, masters
):
    model = linkage.model
    records_by_value = defaultdict(set)
    for record, (_, values) in registrations.items():
        for field_index, field in enumerate(FIELDS):
            records_by_value[field_index, values[field]].add(record)

    def score_match(record: tuple, agreement_mask: int, present_mask: int) -> float:
        odds = model.prior / (1 - model.prior)
        block = set(registrations)
        for field_index, (field, m_prob, u_prob) in enumerate(
            zip(FIELDS, model.same, model.chance)
        ):
            value_group = records_by_value[field_index, registrations[record][1][field]]
            if agreement_mask >> field_index & 1:
                expected_non_matches = (len(value_group) - 1) * (
                    1 - group_size_confidence(len(value_group))
                )
                odds = odds * max(
                    m_prob / max(u_prob, expected_non_matches / len(registrations)), 1
                )
                block = block & value_group
            elif present_mask >> field_index & 1:
                odds *= (1 - m_prob) / (1 - u_prob)
        return 1 / (1 + 1 / (group_size_confidence(len(block)) * odds))

    expected = {record: record for record in registrations}
    for (a, b), (agreement_mask, present_mask) in patterns.items():
        if any(
            score_match(a, submask, present_mask) >= 0.9
            for submask in range(1, agreement_mask + 1)
            if submask & agreement_mask == submask
        ):
            new_master, old_master = sorted([expected[a], expected[b]])
            expected = {
                record: new_master if master == old_master else master
                for record, master in expected.items()
            }
    assert masters == expected


def test_duplicate_detection_has_high_precision_and_recall(registrations, masters):
    true_pairs = get_within_group_pairs(
        {record: entity_id for record, (entity_id, _) in registrations.items()}
    )
    predicted_pairs = get_within_group_pairs(masters)
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.93 * len(true_pairs)


def test_model_recovers_field_agreement_probabilities(linkage):
    weights = linkage.field_weights().toPandas().set_index("field")
    assert list(weights.same_person_agreement) == pytest.approx(
        [(80 / 85) ** 2] * len(FIELDS), abs=0.08
    )
    assert weights.chance_agreement["given_name"] == pytest.approx(1 / 150, rel=0.2)
    assert weights.agreement_weight[
        ["given_name", "birthdate", "card"]
    ].is_monotonic_increasing


def make_edge_case_clinics() -> list[Clinic]:
    """Build clinics covering walk-ins with placeholder values, groups sharing a card and phone, a record with many
    cards and phones, and people registered repeatedly with the same seven rare values.
    """
    cases = {
        us: Clinic(us)
        for us in (
            "400 walk-ins",
            "60 walk-ins",
            "50 holders",
            "51 holders",
            "3 holders",
            "cards",
        )
    }

    def add_card_and_phone(clinic: Clinic, person_id: int, number: str) -> None:
        clinic.add(
            "patient_identifier", patient_id=person_id, identifier=f"made-up {number}"
        )
        clinic.add(
            "person_attribute",
            person_id=person_id,
            person_attribute_type_id=9,
            value=f"5550{number}",
        )

    for count, birthdate in ((400, "1990-01-01"), (60, "1980-01-01")):
        for person_id in range(count):
            walk_in_clinic = cases[f"{count} walk-ins"].person(person_id, birthdate)
            walk_in_clinic.add(
                "person_name",
                person_id=person_id,
                given_name="Desconhecido" if count == 400 else "Anonimo",
            )
            walk_in_clinic.add(
                "patient_identifier",
                patient_id=person_id,
                identifier="123" if count == 400 else "999",
            )
    for count in (3, 50, 51):
        for person_id in range(count):
            add_card_and_phone(
                cases[f"{count} holders"].person(person_id, None),
                person_id,
                f"{count:03}",
            )
    for person_id, numbers in enumerate(
        [["701"], ["702"], [str(number) for number in range(700, 760)]]
    ):
        cases["cards"].person(person_id, None)
        for number in numbers:
            add_card_and_phone(cases["cards"], person_id, number)
    for count, name in ((8, "Oitavo"), (9, "Novenho"), (20, "Vintenar")):
        cases[f"{count} visits"] = repeat_visit_clinic = Clinic(f"{count} visits")
        for person_id in range(count):
            add_card_and_phone(
                repeat_visit_clinic.person(person_id, f"1931-01-{count:02}"),
                person_id,
                f"8{count:02}",
            )
            repeat_visit_clinic.add(
                "person_name",
                person_id=person_id,
                **{part: f"{name}{part[:4]}" for part in NAME_PARTS},
            )
            repeat_visit_clinic.add(
                "person_address", person_id=person_id, address1=f"{name} street"
            )
    return list(cases.values())


@pytest.mark.parametrize("on_top_of_the_sample", [False, True])
def test_common_values_do_not_link_and_all_cards_are_compared_at_any_scale(
    spark, tmp_path, clinics, sample, on_top_of_the_sample
):
    folder = write_records(
        tmp_path,
        [*clinics, *make_edge_case_clinics()],
        sample("sf0.1") if on_top_of_the_sample else None,
    )
    cluster_sizes = defaultdict(list)
    for us, size in (
        Linkage(read_records(spark, folder))
        .identities()
        .select("us", "records")
        .collect()
    ):
        cluster_sizes[us].append(size)
    for facility in ("400 walk-ins", "60 walk-ins", "50 holders", "51 holders"):
        assert set(cluster_sizes[facility]) == {1}
    assert all(
        cluster_sizes[f"{count} visits"] == [count] * count for count in (8, 9, 20)
    )
    assert cluster_sizes["3 holders"] == cluster_sizes["cards"] == [3, 3, 3]
    assert (
        sum(size > 1 for size in cluster_sizes["a"] + cluster_sizes["b"])
        >= 1.5 * REGISTERED_AGAIN
    )


def test_records_without_identifying_values_are_not_linked(spark, tmp_path):
    clinic = Clinic("a").person(1, None).person(2, "1900-01-01").person(3, "1900-01-01")
    identities_df = Linkage(
        read_records(spark, write_records(tmp_path, [clinic]))
    ).identities()
    assert sorted(map(tuple, identities_df.collect())) == [
        ("a", n, "a", n, 1, 1, None) for n in (1, 2, 3)
    ]


def test_small_blocks_shuffle_once_and_large_blocks_are_preaggregated(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    blocks = [(block_id, 2) for block_id in (1, *range(1, 1001))] + [(0, 10**6)] * 5000
    schema = ", ".join(
        [
            "block bigint, agreeing int, present int",
            *(f"{field} bigint" for field in FIELDS),
        ]
    )
    memberships_df = table(
        spark,
        [(block_id, 1, 1, frequency, *[None] * 6) for block_id, frequency in blocks],
        schema,
    )
    pair_counts_df = _pair_classes(
        _build_block_classes(memberships_df, tasks=4)
    ).select("block", "pairs")
    assert count_shuffled_rows(pair_counts_df) < 1100
    assert collect_row_counts(pair_counts_df) == Counter([(0, 5000 * 4999), (1, 2)])
