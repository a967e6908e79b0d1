"""From raw documents to a store of token ids for training a language model.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES STORE

Each stage takes the session, the previous stage's output and the input table directory. All but the last preserve the
input schema. Each result is materialized to the shared directory, so executor loss never forces a stage to rerun.
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kintrace.llm.blocks import BLOCK_BYTES
from kintrace.llm.corpus import held_out, read_table, valid_utf8_text
from kintrace.llm.decontamination import drop_contaminated
from kintrace.llm.encoding import EncodingConfig
from kintrace.llm.language import (
    LanguageModel,
    filter_by_language_score,
    train_language_model,
)
from kintrace.llm.mixing import assign_cyclic_weights, mix_documents
from kintrace.llm.near_duplicates import drop_near_duplicates
from kintrace.llm.queries import SOURCE_WEIGHTS, store_and_verify
from kintrace.session import build_session
from kintrace.storage.workspace import materialize, scratch_folder

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Executors still hold memory from earlier stages when the last one runs, so trade some speed for a smaller cache.
_LOW_MEMORY_ENCODING = EncodingConfig(remembered_pieces=1 << 18)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at twice the block size, unless the session already sets a limit.

    Executors retain the off-heap buffers of their largest batches through all later stages.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SETTING, 2 * BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SETTING)


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents written mostly in one of the model's languages. Drop null, empty and letterless texts.

    If `model` is omitted, one is trained on the `lang` labels. If the model has no languages but some text contains
    letters, raise `ValueError` instead of dropping the whole corpus.
    """
    with _limit_arrow_batch_size(spark):
        model = model or train_language_model(docs.where(~held_out()))
        if (
            not model.languages
            and not docs.where(valid_utf8_text().rlike(r"\p{L}")).isEmpty()
        ):
            raise ValueError(
                "no language was learned; label some documents in lang, or give a model"
            )
        return filter_by_language_score(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Null and empty texts are never treated as duplicates and are all kept.
    """
    with _limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Null and empty benchmark items match nothing.
    """
    with _limit_arrow_batch_size(spark):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to each source's target share of words. A row appears at most three times.

    Null and empty texts count as zero words. A null source is treated as its own source.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write token ids for every row, including repeats, and return each row's location and checksum as read back.

    A null or empty text is stored as just the end token. If `store` is omitted, the files go to a scratch directory
    that lasts for the lifetime of the application.
    """
    with _limit_arrow_batch_size(spark):
        return materialize(
            store_and_verify(
                docs, store or scratch_folder(spark, "tokens"), _LOW_MEMORY_ENCODING
            )
        )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input at any stage produces an empty store."""
    (_, language_stage), *intermediate_stages, (_, write_stage) = STAGES
    docs = materialize(
        language_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir, model)
    )
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, store)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="new folder for the token store")
    parser.add_argument(
        "--languages",
        help="Parquet table of text and lang to learn from, if not the documents",
    )
    args, spark = parser.parse_args(), build_session()
    model = (
        train_language_model(spark.read.parquet(args.languages))
        if args.languages
        else None
    )
    run(spark, args.tables, args.store, model).write.parquet(f"{args.store}/checksums")


if __name__ == "__main__":
    main()
