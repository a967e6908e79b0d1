"""Helpers that build synthetic texts and document DataFrames for the corpus tests."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import table

# Intermediate and output column names used by the operators, added to inputs to catch name collisions.
CLASHING_NAMES = (
    "doc_key",
    "row",
    "node",
    "size",
    "score",
    "kept",
    "spans",
    "taken",
    "host",
    "found",
    "_slot",
    "fold",
)


def make_random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_random_text(rng, 1) + "x"
    return " ".join(words)


def compute_shingles(text: str | None) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with null, empty, blank, unusual and very long texts, null and duplicate IDs, and a duplicate row."""
    rng = Random(0)
    duplicate_text = make_random_text(rng, 90)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "12 + 34 = 46!"),
        (-5, "İ ǅ ß 日本語 🙂🙂 é \x00 <|endoftext|>"),
        (-6, "\n".join(make_random_text(rng, 200) for _ in range(1000))),
        (-7, "z" * 30_000),
        (None, make_random_text(rng, 80)),
        (None, make_random_text(rng, 70)),
        (None, None),
        (-8, make_random_text(rng, 60)),
        (-8, make_random_text(rng, 50)),
        (-9, duplicate_text),
        (-9, duplicate_text),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text, and the `extra_schema` and `CLASHING_NAMES` columns."""
    docs_df = table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return docs_df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("the caller's own")))


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    arrow_table = pq.read_table(
        Path(sample_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))
