"""Test the pipeline end to end on a corpus that exercises every stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from kintrace.llm.language import train_language_model
from kintrace.llm.token_store import read_token_store
from kintrace.storage.workspace import materialize
from tests.comparison import table
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)

METADATA_SCHEMA = "lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, items):
    documents(spark, rows, METADATA_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(18)
    clean_texts = [make_random_text(rng, 100) for _ in range(6)]
    question = make_random_text(rng, 12)
    texts_to_drop = {
        6: "12345",
        7: replace_random_words(rng, clean_texts[0], 1),
        8: clean_texts[1],
        9: f"{make_random_text(rng, 50)} {question}",
    }
    rows = [
        (n, text, "xx", "b" if n else "a", len(text))
        for n, text in [*enumerate(clean_texts), *texts_to_drop.items()]
    ]
    rows += [(n, text, None, None, None) for n, text in make_edge_case_rows()]
    data_dir = write_tables(spark, tmp_path, rows, [(1, question)])

    original_conf = spark.conf.getAll
    input_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {"documents": Counter(row.doc_id for row in docs.collect())}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert ids_by_stage["documents"] - ids_by_stage["language_id"] == Counter(
        [6, -1, -2, -3, -4, None]
    )
    assert ids_by_stage["language_id"] - ids_by_stage["near_duplicates"] == Counter(
        [7, 8, -9]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [9]
    )
    assert (
        ids_by_stage["source_mixing"].keys() <= ids_by_stage["decontamination"].keys()
    )
    assert ids_by_stage["source_mixing"][0] == 3
    assert ids_by_stage["token_ids"] == ids_by_stage["source_mixing"]
    assert spark.conf.getAll == original_conf


def test_unlabelled_corpus_raises_unless_model_is_provided(spark):
    unlabelled_df = documents(
        spark, [(n, "some words", None, "a", 10) for n in range(5)], METADATA_SCHEMA
    )
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.filter_languages(spark, unlabelled_df, "")
    model = train_language_model(
        documents(spark, [(1, "other words", "xx")], "lang string")
    )
    assert (
        corpus_pipeline.filter_languages(spark, unlabelled_df, "", model).count() == 5
    )


@pytest.mark.parametrize("rows", [[], [(1, "a few words", "xx", "a", 11)]])
def test_run_writes_token_store(spark, tmp_path, rows):
    data_dir = write_tables(spark, tmp_path, rows, [])
    store_path = str(tmp_path / "store")
    assert (
        corpus_pipeline.run(spark, data_dir, store_path).count()
        == read_token_store(spark, store_path).count()
        == len(rows)
    )
