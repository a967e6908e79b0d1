"""Query entry points that run each network analysis on a folder of records."""

from pyspark.sql import DataFrame, SparkSession

from kintrace.dates import STANDARD_DATES, ReportDates
from kintrace.network import exposure, generations
from kintrace.sources.records import read_records


def contact_clusters(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Group people into connected family and partner networks, and count the known positives in each."""
    return exposure.find_contact_clusters(read_records(spark, folder), dates.monitoring)


def exposure_distance(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Compute the number of hops from each person to the nearest known positive."""
    return exposure.compute_exposure_distance(
        read_records(spark, folder), dates.monitoring
    )


def network_exposure_rank(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Score everyone in the network by proximity to known positives, using personalised PageRank."""
    return exposure.compute_exposure_rank(read_records(spark, folder), dates.monitoring)


def tracing_generations(
    spark: SparkSession, folder: str, dates: ReportDates = STANDARD_DATES
) -> DataFrame:
    """Build chains of index patients who were first traced as contacts, and count each patient's downstream cases."""
    return generations.compute_tracing_generations(
        read_records(spark, folder), dates.cutoff
    )
