"""Check that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from kintrace import read_records
from kintrace.analytics import estimates, queries
from kintrace.definitions import render_sql_definition
from kintrace.identity.queries import approx_similar_names
from tests.comparison import collect_row_counts, run_sql


@pytest.fixture(scope="module", params=["messy", "sf0.1"])
def folder(request, messy_folder, sample) -> str:
    """Return the path to the edge-case dataset or to a sample large enough to saturate the sketches."""
    return messy_folder if request.param == "messy" else sample(request.param)


@pytest.fixture(scope="module")
def exact(folder) -> pd.DataFrame:
    obs = pd.read_parquet(f"{folder}/obs.parquet").query("voided == 0")
    return obs[["us"]].assign(
        person=obs.us + ":" + obs.person_id.astype(str),
        concept=obs.concept_id.astype(str),
        year=obs.obs_datetime.dt.year,
        month=obs.obs_datetime.dt.strftime("%Y%m"),
        delay=(obs.date_created - obs.obs_datetime).dt.total_seconds().astype(int),
    )


@pytest.fixture
def scattered_obs(spark, folder):
    """Repartition the observations so that per-partition sketches must be merged."""
    return read_records(spark, folder).obs.repartition(20)


def test_people_seen_is_within_five_percent_at_every_level(spark, folder, exact):
    estimated = {
        tuple(row[:3]): row[3:]
        for row in queries.approx_people_seen(spark, folder).collect()
    }
    grouping_sets = {
        "facility_month": ["us", "month"],
        "facility": ["us"],
        "month": ["month"],
        "total": [],
    }
    for level, keys in grouping_sets.items():
        for values, people in (
            exact.assign(level=level).groupby(["level", *keys]).person
        ):
            group = dict(zip(keys, values[1:]))
            obs_count, approx_distinct = estimated.pop(
                (level, group.get("us"), group.get("month"))
            )
            assert obs_count == len(people)
            assert approx_distinct == pytest.approx(people.nunique(), rel=0.05, abs=2)
    assert not estimated


def test_entry_delay_quantiles_are_observed_values_within_rank_error(
    scattered_obs, exact
):
    delays = {
        group: np.sort(values) for group, values in exact.groupby(["us", "year"]).delay
    }
    for us, year, obs_count, *quantiles in estimates.estimate_entry_delays(
        scattered_obs
    ).collect():
        sorted_delays = delays.pop((us, year))
        assert obs_count == len(sorted_delays)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(sorted_delays == estimate) + 1
            assert (
                np.abs(ranks - probability * obs_count).min() <= 0.005 * obs_count + 1
            )
    assert not delays


def test_heavy_hitters_include_all_frequent_items_and_no_rare_items(
    scattered_obs, exact
):
    heavy_hitters = estimates.find_heavy_hitters(scattered_obs).collect()
    for kind in ("person", "concept"):
        freqs = exact[kind].value_counts(normalize=True)
        estimated = {
            row.item: row.estimated_rows / len(exact)
            for row in heavy_hitters
            if row.kind == kind
        }
        assert (
            set()
            < set(freqs[freqs >= 0.01].index)
            <= set(estimated)
            <= set(freqs[freqs >= 0.005].index)
        )
        assert estimated == pytest.approx(freqs[list(estimated)].to_dict(), abs=0.002)


def test_empty_input_has_no_heavy_hitters(scattered_obs):
    assert (
        estimates.find_heavy_hitters(scattered_obs.where("obs_id < 0")).collect() == []
    )


def test_similar_names_has_no_false_positives_and_high_recall(spark, mixed_folder):
    true_pairs = {
        tuple(row.values())
        for row in run_sql(
            render_sql_definition("similar_names"), mixed_folder
        ).to_pylist()
    }
    pair_counts = collect_row_counts(approx_similar_names(spark, mixed_folder))
    fuzzy_pairs = {pair for pair in true_pairs if pair[-1] < 1}
    assert set(pair_counts.values()) == {1}
    assert true_pairs - fuzzy_pairs <= set(pair_counts) <= true_pairs
    assert len(fuzzy_pairs & set(pair_counts)) >= 0.95 * len(fuzzy_pairs) > 0
