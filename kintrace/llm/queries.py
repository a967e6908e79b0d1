"""Queries that run the corpus operators on a folder of tables and return counts and digests for easy comparison."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    covar_pop,
    crc32,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from kintrace.llm.corpus import held_out, read_table
from kintrace.llm.decontamination import find_contamination
from kintrace.llm.encoding import EncodingConfig, resolve_tokenizer_path
from kintrace.llm.hard_negatives import mine_hard_negatives
from kintrace.llm.jaccard_join import find_similarity_classes
from kintrace.llm.language import identify_languages, train_language_model
from kintrace.llm.mixing import assign_cyclic_weights, plan_mix
from kintrace.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from kintrace.llm.quality import apply_quality_rules
from kintrace.llm.repeats import RepeatConfig, remove_repeats
from kintrace.llm.spans import total_length
from kintrace.llm.token_counts import count_tokens, paragraph_sections
from kintrace.llm.token_store import read_token_store, write_token_store
from kintrace.llm.toxicity import score_toxicity, train_toxicity_model
from kintrace.llm.vectors import embedding, to_fixed_point, is_finite, vec_id
from kintrace.llm.whitening import whiten
from kintrace.storage.workspace import materialize, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out()))
    )
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select("doc_id", held_out(), "lang_pred", "score", languages)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a temporary token store and read back each document's offset, length and checksum."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def store_and_verify(
    docs: DataFrame, path: str, encoding: EncodingConfig = EncodingConfig()
) -> DataFrame:
    """Write a token store and read back each document's `start`, `n_tokens` and token id checksum."""
    write_token_store(
        docs, path, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID, encoding=encoding
    )
    stored = read_token_store(docs.sparkSession, path, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = score_toxicity(docs, train_toxicity_model(docs, labels.where(~held_out())))
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining text.

    Also reports whether each document has a repeated passage of over 50 words, and how many words such passages cover.
    """
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents"), RepeatConfig(passage_words=51)
    )
    summary_columns = [
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    repeated_word_count = total_length(col("passages"))
    passage_columns = [
        repeated_word_count.alias("n_repeated_words"),
        (repeated_word_count > 0).alias("has_repeated_passage"),
    ]
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", *summary_columns, *passage_columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    summary_columns = [
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
    ]
    return contamination.select(
        "doc_id", "n_words", "n_hit", *summary_columns, "contaminated"
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough text remains after per-source boilerplate removal."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).drop("text")


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document as a whole and count the tokens per paragraph."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        paragraph_sections(),
        resolve_tokenizer_path(TOKENIZER),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity and whether it has the group's representative id."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every 100th vector, searching all vectors.

    Every seventh vector is first reassigned to the next label to simulate label noise.
    """
    noisy_label = when(
        vec_id() % 7 == 0, (col("label").cast("long") + 1) % 10
    ).otherwise(col("label"))
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings").withColumn("label", noisy_label),
        vec_id() % 100 == 0,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first eight whitened components, after converting it to fixed point with a large offset.

    `deviation` is the squared distance from the mean multiplied by n squared, or null if that overflows a long.
    `identity_error` is the maximum absolute difference between the output covariance and the identity matrix.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(is_finite(embedding()))
    vectors = vectors.select(
        vec_id().alias("id"),
        to_fixed_point(embedding(), 1024, 100_000).alias("embedding"),
    )
    vectors = materialize(vectors.withColumn("vec_id", monotonically_increasing_id()))
    projected, model = whiten(vectors, components=8)
    projected = materialize(projected)
    whitened = col("whitened")

    component_pairs = combinations_with_replacement(range(len(model.variances)), 2)
    covariance_errors = [
        F.abs(covar_pop(whitened[i], whitened[j]) - int(i == j))
        for i, j in component_pairs
    ]
    identity_error = max(projected.agg(lit(0.0), *covariance_errors).first())
    sums = lit([int(total) for total in model.sums]).cast("array<long>")
    n = lit(model.count).cast("long")
    scaled_diffs = zip_with("embedding", sums, lambda value, total: n * value - total)
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    rows = vectors.select("vec_id", "id", deviation.alias("deviation")).join(
        projected, "vec_id"
    )
    return rows.select("id", "deviation", posexplode(whitened)).select(
        col("id").alias("vec_id"),
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and edge count from an exact Jaccard join at an 80% threshold."""
    return find_similarity_classes(read_table(spark, data_dir, "documents"))
