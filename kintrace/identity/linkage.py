"""Probabilistic linkage of person records across facilities.

All record pairs are scored without being materialized. Records that agree on a set of fields share a *block* for
that set, and each block is split into *classes* by which fields are present. Multiplying class sizes gives the exact
pair count for every comparison pattern, which is all the model needs for training. Two classes match if the blocking
fields provide enough evidence even when all other fields disagree. Their records are then linked to one
representative per class, so a block of any size adds one link per record.

All non-voided addresses, phones and cards are compared. Two records agree on a field if they share any of its values.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from kintrace import schemas
from kintrace.functions.observations import is_not_voided
from kintrace.functions.text import card_key, match_key
from kintrace.identity.masters import with_identities
from kintrace.identity.match_model import (
    MatchModel,
    Pattern,
    to_exact_pattern_counts,
    group_size_confidence,
)
from kintrace.operators.joins import skew_join
from kintrace.operators.key_filter import split_by_bloom_filter
from kintrace.operators.shape import create_small_table, union_by_name
from kintrace.operators.spelling import find_spelling_corrections
from kintrace.plans.people import NAME_PARTS, get_current_names, get_phone_numbers
from kintrace.schemas import PERSON_KEY
from kintrace.sources.records import Records
from kintrace.storage.workspace import materialize, estimate_num_tasks

FIELDS = (*NAME_PARTS, "birthdate", "address", "phone", "card")

# Placeholder that clerks enter when the birthdate is unknown.
_UNKNOWN_BIRTHDATE = "1900-01-01"
# Traits have at most one value per record. Locators can have several, and are rarely shared by different people.
_TRAITS, _LOCATORS = FIELDS[:4], FIELDS[4:]
_FIELD_BITS = {field: 1 << index for index, field in enumerate(FIELDS)}

_CLASS_KEY = ["block", "agreeing", "present"]
# Blocks that may exceed this many records are pre-aggregated to avoid sending all their rows to one task.
_LARGE_BLOCK_SIZE = 100_000


def _strip_parenthetical(col_name: str) -> Column:
    return substring_index(col_name, "(", 1)


def _unpivot_fields(rows: DataFrame, **field_exprs: Column) -> DataFrame:
    """Unpivot to one row per person, `field` index and non-empty `text`."""
    entries = [
        struct(lit(FIELDS.index(field)).alias("field"), expr.alias("text"))
        for field, expr in field_exprs.items()
    ]
    return rows.select(*PERSON_KEY, inline(array(*entries))).where(col("text") != "")


def _normalize_name_parts(person_name: DataFrame) -> DataFrame:
    """Normalize current name parts to their common spelling so that names with typos still match."""
    name_parts = _unpivot_fields(
        get_current_names(person_name), **{part: match_key(part) for part in NAME_PARTS}
    )
    words = materialize(name_parts.withColumnRenamed("text", "word"))
    corrections = materialize(find_spelling_corrections(words))
    candidates, unchanged = split_by_bloom_filter(words, corrections, ["word"])
    corrected = union_by_name(
        [skew_join(candidates, corrections, ["word"], "left"), unchanged]
    )
    return corrected.select(
        *PERSON_KEY, "field", coalesce("usual", "word").alias("text")
    )


def _hash_field_values(records: Records) -> DataFrame:
    """Return one row per registered person, `field` index and hashed `value`. Only locators can be multi-valued."""
    birthdate = nullif(col("birthdate").cast("string"), lit(_UNKNOWN_BIRTHDATE))
    addresses = records.person_address.where(
        is_not_voided() & col("person_id").isNotNull()
    )
    street = match_key("address1", "a-z0-9")
    neighbourhood = match_key("address6", "a-z0-9")
    phones = get_phone_numbers(records.person_attribute)
    digits = regexp_replace(_strip_parenthetical("phone"), "[^0-9]", "")
    cards = records.patient_identifier.where(is_not_voided()).withColumnRenamed(
        "patient_id", "person_id"
    )
    locators = [
        _unpivot_fields(
            addresses, address=when(street != "", concat_ws("|", street, neighbourhood))
        ),
        _unpivot_fields(phones, phone=when(digits.rlike("[1-9][0-9]{4}"), digits)),
        _unpivot_fields(cards, card=card_key(_strip_parenthetical("identifier"))),
    ]

    def hash_values(df: DataFrame) -> DataFrame:
        return df.select(*PERSON_KEY, "field", xxhash64("field", "text").alias("value"))

    def hash_registered_values(df: DataFrame) -> DataFrame:
        return skew_join(
            hash_values(df), records.person.select(PERSON_KEY), PERSON_KEY, "left_semi"
        )

    birthdates = hash_values(
        _unpivot_fields(records.person.dropna(subset=PERSON_KEY), birthdate=birthdate)
    )
    names = hash_registered_values(_normalize_name_parts(records.person_name))
    return union_by_name(
        [
            names,
            birthdates.distinct(),
            hash_registered_values(union_by_name(locators)).distinct(),
        ]
    )


def _find_shared_values(field_values: DataFrame) -> DataFrame:
    """Return the `field`, `value` and frequency (`holders`) of each value that a `node` shares with another record.

    Values of a field that occur in exactly the same records are deduplicated, so two records with two phones in common
    count as one pair.
    """
    holder_set_hash = xxhash64("field", bit_xor(xxhash64("node"))).alias("holder_set")
    value_counts = (
        field_values.groupBy("value", "field")
        .agg(count("*").alias("holders"), holder_set_hash)
        .where(col("holders") > 1)
    )
    value_counts = materialize(
        value_counts.groupBy("holder_set", "field", "holders").agg(
            F.min("value").alias("value")
        )
    )
    shared_values = skew_join(
        split_by_bloom_filter(field_values, value_counts, ["value"])[0],
        value_counts,
        ["value", "field"],
    )
    return shared_values.select(
        "node", "field", col("holder_set").alias("value"), "holders"
    )


def _build_profiles(field_values: DataFrame, shared_values: DataFrame) -> DataFrame:
    """Return each record's `present` bitmask, shared trait values and frequencies, and shared locator counts."""
    is_field = {field: col("field") == index for index, field in enumerate(FIELDS)}
    shared_summary = shared_values.groupBy("node").agg(
        *[
            F.max(when(is_field[field], struct("value", "holders"))).alias(field)
            for field in _TRAITS
        ],
        struct(*[count_if(is_field[field]).alias(field) for field in _LOCATORS]).alias(
            "locators"
        ),
    )
    present_masks = field_values.groupBy("node").agg(
        bit_or(F.expr("shiftleft(1, field)")).alias("present")
    )
    return present_masks.join(shared_summary, "node", "left")


def _refine_blocks(
    members: DataFrame, shared_values: DataFrame, field: str
) -> DataFrame:
    """Split blocks by one more locator field and return the members of sub-blocks with at least two records.

    The member with the most shared values in each block is probed with the other members' values instead of being
    expanded. This avoids a Cartesian product of all the cards and phones on a catch-all record.
    """
    locator_values = shared_values.where(col("field") == FIELDS.index(field)).drop(
        "field"
    )
    members = members.where(col(f"profile.locators.{field}") > 0)
    largest_profile = F.max(struct(f"profile.locators.{field}", "profile"))[
        "profile"
    ].alias("richest")
    other_members = skew_join(
        members, members.groupBy("block").agg(largest_profile), ["block"]
    )
    other_members = other_members.withColumns(
        {"node": col("profile.node"), "richest_node": col("richest.node")}
    )
    other_members = skew_join(
        other_members.where(col("node") != col("richest.node")),
        locator_values,
        ["node"],
    )
    value_lookup = locator_values.select(
        col("node").alias("richest_node"), "value", lit(True).alias("richest_has_it")
    )
    other_members = skew_join(
        other_members, value_lookup, ["richest_node", "value"], "left"
    )
    refined_exprs = {
        "block": xxhash64("block", "value"),
        "profile": explode(
            array_compact(array("profile", when(col("richest_has_it"), col("richest"))))
        ),
        field: col("holders"),
    }
    columns = [
        refined_exprs.get(name, col(name)).alias(name) for name in members.columns
    ]
    refined_members = materialize(other_members.select(columns).distinct())
    multi_record_blocks = (
        refined_members.groupBy("block").count().where(col("count") > 1)
    )
    return skew_join(refined_members, multi_record_blocks, ["block"], "left_semi")


def _memberships(field_values: DataFrame) -> DataFrame:
    """Return one row per record and combination of values it could share, including the empty combination.

    Each field's column holds the frequency of the combination's value, or null if the combination omits that field.
    """
    shared_values = materialize(_find_shared_values(field_values))
    profiles = materialize(_build_profiles(field_values, shared_values))
    members = profiles.select(
        lit(0).cast("long").alias("block"), struct("*").alias("profile")
    )
    members = members.withColumns(dict.fromkeys(_LOCATORS, lit(None).cast("long")))
    for field in _LOCATORS:
        members = union_by_name(
            [members, materialize(_refine_blocks(members, shared_values, field))]
        )

    def non_null_mask(columns: dict[str, Column]) -> Column:
        return reduce(
            add,
            (
                when(column.isNull(), 0).otherwise(_FIELD_BITS[field])
                for field, column in columns.items()
            ),
        )

    shared_mask = non_null_mask({field: col("profile")[field] for field in _TRAITS})
    subset = col("subset")
    selected_traits = {
        field: when(subset.bitwiseAND(_FIELD_BITS[field]) > 0, col("profile")[field])
        for field in _TRAITS
    }
    return (
        members.withColumn("subset", explode(sequence(lit(0), shared_mask)))
        .where(subset.bitwiseAND(shared_mask) == subset)
        .select(
            xxhash64(
                "block", *[trait["value"] for trait in selected_traits.values()]
            ).alias("block"),
            (subset + non_null_mask({field: col(field) for field in _LOCATORS})).alias(
                "agreeing"
            ),
            "profile.present",
            "profile.node",
            *[
                trait["holders"].alias(field)
                for field, trait in selected_traits.items()
            ],
            *_LOCATORS,
        )
    )


def _build_block_classes(memberships: DataFrame, tasks: int) -> DataFrame:
    """Return each class's `size` and its block's highest locator frequency (`locator_holders`), partitioned by block.

    A block's size is bounded by the frequency of its rarest value. Most blocks hold a single record, so
    pre-aggregating them before the repartition would only add a second shuffle.
    """
    columns = [*_CLASS_KEY, greatest(*_LOCATORS).alias("locator_holders")]
    is_small = coalesce(least(*FIELDS) <= _LARGE_BLOCK_SIZE, lit(False))
    partial_counts = [
        memberships.where(is_small).select(*columns, lit(1).alias("size")),
        memberships.where(~is_small).groupBy(*columns).agg(count("*").alias("size")),
    ]
    return (
        union_by_name(partial_counts)
        .repartition(tasks, "block")
        .groupBy(*_CLASS_KEY, "locator_holders")
        .agg(F.sum("size").alias("size"))
    )


def _pair_classes(classes: DataFrame) -> DataFrame:
    """Pair the classes within each block, returning the fields present in both and the number of ordered record pairs.

    A block has at most one class per subset of the fields, regardless of how many `records` it holds.
    """
    blocks = classes.groupBy("block", "agreeing", "locator_holders").agg(
        F.sum("size").alias("records"),
        collect_list(struct("present", "size")).alias("classes"),
    )
    is_same_class = (col("present") == col("other.present")).cast("long")
    return (
        blocks.where(col("records") > 1)
        .select("*", inline("classes"))
        .withColumn("other", explode("classes"))
        .where(col("other.size") > is_same_class)
        .select(
            *_CLASS_KEY,
            "locator_holders",
            "records",
            col("other.present").alias("other_present"),
            col("present").bitwiseAND(col("other.present")).alias("both_present"),
            (
                col("size").cast("decimal(18,0)") * (col("other.size") - is_same_class)
            ).alias("pairs"),
        )
    )


def _count_pairs_by_pattern(
    class_pairs: DataFrame,
) -> tuple[dict[Pattern, int], dict[Pattern, float]]:
    """Return the exact pair count per pattern, and the down-weighted counts used for training.

    Different people often share a single trait. But a large group that shares several traits, or a locator, would
    train the model to treat placeholder values as matches. Counts for those patterns are therefore capped at a total
    weighted by `group_size_confidence`.
    """
    weighted_pairs = col("pairs") * group_size_confidence(
        greatest("records", "locator_holders")
    )
    totals = (
        class_pairs.groupBy("agreeing", "both_present")
        .agg(F.sum("pairs"), F.sum(weighted_pairs))
        .collect()
    )
    cumulative_counts = {
        (agreeing, present): int(pairs) // 2 for agreeing, present, pairs, _ in totals
    }
    counts = to_exact_pattern_counts(cumulative_counts, len(FIELDS))
    uncapped_masks = {0, *(_FIELD_BITS[field] for field in _TRAITS)}
    caps = {
        (agreeing, present): pairs / 2
        for agreeing, present, _, pairs in totals
        if agreeing not in uncapped_masks
    }
    return counts, {
        pattern: max(min(pairs, caps.get(pattern, pairs)), 0)
        for pattern, pairs in counts.items()
    }


class Linkage:
    """Fits a match model on all pairs of person records and uses it to resolve identities."""

    def __init__(self, records: Records):
        self._people = records.person.select("us", "person_id")
        self._population = self._people.count()
        field_values = materialize(
            _hash_field_values(records).select(
                struct("us", "person_id").alias("node"), "field", "value"
            )
        )
        self._memberships = _memberships(field_values)
        num_tasks = estimate_num_tasks(
            field_values.sparkSession, self._population * 2 ** len(_TRAITS)
        )
        self._meetings = materialize(
            _pair_classes(_build_block_classes(self._memberships, num_tasks))
        )
        self.pairs_per_pattern, training_counts = _count_pairs_by_pattern(
            self._meetings
        )
        self.model = MatchModel.fit(training_counts, len(FIELDS))

    def field_weights(self) -> DataFrame:
        """Return each field's m- and u-probabilities, and its agreement and disagreement weights in bits."""
        metric_columns = (
            "same_person_agreement",
            "chance_agreement",
            "agreement_weight",
            "disagreement_weight",
        )
        schema = schemas.columns(
            field=schemas.TEXT, **dict.fromkeys(metric_columns, DoubleType())
        )
        rows = zip(FIELDS, self.model.same, self.model.chance, *self.model.weights())
        return create_small_table(self._people.sparkSession, rows, schema)

    def identities(self, threshold: float = 0.9) -> DataFrame:
        """Return every person record with its resolved identity and the match probability of its best link, if any."""
        # A frequency of 1 gives an upper bound on the match probability, so prune classes that still miss the threshold.
        min_frequencies = [
            when(col("agreeing").bitwiseAND(_FIELD_BITS[field]) > 0, 1)
            for field in FIELDS
        ]
        candidate_pairs = self._meetings.where(
            (col("agreeing") > 0) & (self._probability(min_frequencies) >= threshold)
        )
        candidate_pairs = materialize(
            candidate_pairs.select(
                *_CLASS_KEY, "other_present", "both_present", "records"
            )
        )
        candidate_members = materialize(
            split_by_bloom_filter(self._memberships, candidate_pairs, ["block"])[0]
        )
        representatives = materialize(
            candidate_members.groupBy(*_CLASS_KEY, *FIELDS).agg(
                F.min("node").alias("neighbour")
            )
        )
        scored_pairs = candidate_pairs.join(representatives, _CLASS_KEY).withColumn(
            "probability", self._probability([*map(col, FIELDS)])
        )
        matched_pairs = materialize(
            scored_pairs.where(col("probability") >= threshold).drop(
                *FIELDS, "both_present", "records"
            )
        )
        best_matches = matched_pairs.groupBy(*_CLASS_KEY, "neighbour").agg(
            F.max("probability").alias("probability")
        )
        member_links = materialize(
            skew_join(candidate_members, best_matches, _CLASS_KEY).select(
                "node", "neighbour", "probability"
            )
        )
        other_representatives = representatives.select(*_CLASS_KEY, "neighbour").toDF(
            "block", "agreeing", "other_present", "node"
        )
        class_links = matched_pairs.join(
            other_representatives, ["block", "agreeing", "other_present"]
        )
        links = union_by_name(
            df.select("node", "neighbour") for df in (member_links, class_links)
        )
        match_probabilities = member_links.groupBy("node.person_id", "node.us").agg(
            F.max("probability").alias("match_probability")
        )
        resolved = with_identities(self._people, links, "person_id")
        return resolved.join(match_probabilities, PERSON_KEY, "left").select(
            *resolved.columns, "match_probability"
        )

    def _probability(self, frequencies: list[Column]) -> Column:
        return self.model.probability_in_block(
            frequencies, col("both_present"), col("records"), self._population
        )
