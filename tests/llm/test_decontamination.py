"""Test winnowing-based decontamination against a brute-force lookup of every document window."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from kintrace.llm import decontamination
from kintrace.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from kintrace.llm.queries import benchmark_contamination
from tests.comparison import collect_row_counts, table
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    """Yield each row's ID, word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = split_words(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), tuple(sorted(positions)), tuple(sorted(matched_ids))


def assert_matches_brute_force(spark, rows, items, config=WinnowingConfig()):
    results = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), config
    ).collect()
    positions_by_row = [
        tuple(position for span in row.spans for position in range(*span))
        for row in results
    ]
    actual = Counter(
        (row.doc_id, row.n_words, positions, tuple(row.item_ids))
        for row, positions in zip(results, positions_by_row)
    )
    assert actual == Counter(brute_force_contamination(rows, items))
    assert [(row.n_hit, row.contaminated) for row in results] == [
        (len(positions), bool(positions)) for positions in positions_by_row
    ]


@pytest.fixture(scope="module")
def planted():
    rng, rows = Random(11), make_edge_case_rows()
    question = make_random_text(rng, 25).split()
    items = [(10, " ".join(question)), (9, " ".join(question[5:]))]
    items += [(3, "Two words"), (3, "two words"), (4, None), (5, "?!")]
    items += [
        (None, rows[7][1][:200]),
        (6, rows[10][1]),
        (7, rows[12][1][100:]),
        (8, "la " * 10),
    ]
    texts = [
        f"{make_random_text(rng, 9)} {', '.join(question).upper()}.",
        " ".join(question[:10]),
        " ".join(question[:9]),
        " ".join([*question[:11], "break", *question[11:]]),
        "two_WORDS, two swords, two",
        "words",
        "la " * 9,
        "la " * 14,
    ]
    return [*enumerate(texts), *rows], items


def test_handles_injected_passages_short_items_and_edge_cases(spark, planted):
    assert_matches_brute_force(spark, *planted)


@pytest.mark.parametrize("gram", [2, 7, 10])
def test_finds_all_windows_despite_ngram_ties_and_chance_matches(
    spark, gram, as_if_large
):
    rng = Random(gram)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(7, 40))) for _ in range(120)]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts[12:])),
        list(enumerate(texts[:12])),
        WinnowingConfig(gram=gram),
    )


def test_shared_preamble_matches_once_per_document_and_reports_all_items(spark):
    rng = Random(21)
    preamble = make_random_text(rng, 10)
    items = [
        (item_id, f"{preamble} item{item_id} {make_random_text(rng, 5)}")
        for item_id in range(200)
    ]
    rows = [
        (doc_id, f"{make_random_text(rng, 5)} {preamble} {make_random_text(rng, 5)}")
        for doc_id in range(100)
    ]
    assert_matches_brute_force(spark, [*rows, (100, items[7][1])], items)
    _, matches_df, _ = decontamination._find_shared_spans(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), WinnowingConfig()
    )
    ngrams_per_window = 4
    assert matches_df.count() <= ngrams_per_window * len(rows)


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, planted):
    rows, items = planted
    clean_rows = [
        row
        for row, (_, _, positions, _) in zip(
            rows, brute_force_contamination(rows, items)
        )
        if not positions
    ]
    result_df = drop_contaminated(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        documents(spark, clean_rows)
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_sample_digests_match_brute_force(spark, sample):
    data_dir = sample("sf0.01")
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    reference = brute_force_contamination(
        rows, read_sample_rows(data_dir, "benchmark", "item_id", "text")
    )

    def hash_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hash_ids(item_ids),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in reference
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert collect_row_counts(benchmark_contamination(spark, data_dir)) == Counter(
        expected
    )
