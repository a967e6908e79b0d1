"""De-identify the report for external analysts by tokenizing person ids and masking small groups' quasi-identifiers."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, sha2, struct, when

from kintrace import schemas
from kintrace.functions.people import contact_groups
from kintrace.operators.joins import skew_join
from kintrace.operators.shape import create_small_table
from kintrace.storage.targets import expire
from kintrace.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


def deidentify_report(
    report: DataFrame, secret: str, min_group_size: int = 5
) -> DataFrame:
    """Reduce each report row to two tokens, five quasi-identifiers and the test result.

    For a given `secret`, a person has the same token as contact or index patient, and across runs. If fewer than
    `min_group_size` rows share all five quasi-identifiers (including nulls), those columns are set to null and the
    row is flagged as `masked`.
    """
    if not secret:
        raise ValueError(
            "without a secret, anyone could work the tokens back to people"
        )
    # Pass the secret as a scalar subquery. A literal would appear in query plans and therefore in Spark's logs.
    secret_col = create_small_table(
        report.sparkSession, [(secret,)], schemas.columns(secret=schemas.TEXT)
    ).scalar()

    def tokenize(id_column: str) -> Column:
        return sha2(concat_ws("|", secret_col, "us", id_column), 256)

    quasi_identifiers = {
        name: col(name) for name in ("distrito", "periodo_alocacao")
    } | contact_groups()
    rows = report.withColumn(
        "traits",
        struct(*[column.alias(name) for name, column in quasi_identifiers.items()]),
    )
    groups = rows.groupBy("traits").agg((count("*") < min_group_size).alias("masked"))
    return skew_join(rows, groups, ["traits"]).select(
        tokenize("conviventePersonId").alias("contact_token"),
        tokenize("patient_id").alias("index_token"),
        *[
            when(~col("masked"), col("traits")[name]).alias(name)
            for name in quasi_identifiers
        ],
        "hivTestResultAfter",
        "masked",
    )


class Export(NamedTuple):
    """The exported `rows` as read back from storage, and the `folder` to share, which contains only this export."""

    rows: DataFrame
    folder: str


def export_deidentified(
    report: DataFrame, folder: str, secret: str, min_group_size: int = 5
) -> Export:
    """Overwrite the table in `folder` with the output of `deidentify_report`, and `expire` earlier exports.

    An earlier export may expose people who are now masked. Exports written by another process remain until the site's
    retention policy removes them, so give analysts only the returned folder.
    """
    rows = deidentify_report(report, secret, min_group_size)
    table = VersionedTable(report.sparkSession, folder, rows.schema)
    table.replace(rows)
    for retained_export in expire(report.sparkSession, folder):
        log.warning("an earlier export is still stored in %s", retained_export.folder)
    return Export(table.read(), *table.paths())
