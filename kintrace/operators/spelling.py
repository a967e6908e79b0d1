"""Correct typos using word frequencies from the input data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, struct

from kintrace.functions.signatures import deletion_variants
from kintrace.storage.workspace import materialize

# In shorter words, a one-letter edit tends to be a different word rather than a typo.
_MIN_LETTERS = 4
# A word is treated as a typo if a similar word is at least this many times as frequent.
_MIN_FREQUENCY_RATIO = 10


def find_spelling_corrections(words: DataFrame) -> DataFrame:
    """Map each rare `word` to its `usual` spelling: the most frequent word one typo away from it.

    Two words are one typo apart if deleting at most one letter from each makes them equal (symmetric delete).
    This covers a deletion, insertion, substitution or transposition, and needs only a grouping of the
    vocabulary rather than pairwise comparisons.
    """
    vocabulary = materialize(words.groupBy("word").count()).where(
        length("word") >= _MIN_LETTERS
    )
    variants = vocabulary.withColumn("stem", explode(deletion_variants(col("word"))))
    most_frequent = variants.groupBy("stem").agg(
        F.max(struct("count", "word")).alias("near")
    )
    count, candidate = col("count"), col("near")
    return (
        variants.join(most_frequent.hint("merge"), "stem")
        .groupBy("word", "count")
        .agg(F.max(candidate).alias("near"))
        .where(count * _MIN_FREQUENCY_RATIO <= candidate["count"])
        .select("word", candidate["word"].alias("usual"))
    )
