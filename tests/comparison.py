"""Helpers for building small DataFrames and comparing results with expected rows or DuckDB output."""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.clinic import TABLES


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame with a DDL schema such as 'id int, name string', preserving row order."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_row_counts(result: DataFrame) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, result.collect()))


def rows_scanned(result: DataFrame) -> int:
    """Execute the query and count the rows output by its Parquet scans. Adaptive execution must be off."""
    result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_scans(result: DataFrame) -> int:
    """Count the bucketed table scans below a shuffle in the physical plan. Adaptive execution must be off."""

    def count_scans(node: JavaObject, below_shuffle: bool) -> int:
        name, children = node.nodeName(), node.children()
        child_counts = [
            count_scans(children.apply(i), below_shuffle or name == "Exchange")
            for i in range(children.size())
        ]
        return sum(child_counts) + (
            below_shuffle and name.startswith("Scan parquet spark_catalog")
        )

    return count_scans(result._jdf.queryExecution().executedPlan(), False)


def count_shuffled_rows(result: DataFrame) -> int:
    """Execute the query and count the rows written by all shuffles. Adaptive execution must be off."""

    def count_rows(node: JavaObject) -> int:
        children = node.children()
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_rows(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return count_rows(result._jdf.queryExecution().executedPlan())


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a query in DuckDB with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, folder: str, ignore: Collection[str] = ()
) -> None:
    """Assert that `result`, excluding the columns in `ignore`, matches the output of the DuckDB query."""
    assert_same_table(result.drop(*ignore).toArrow(), run_sql(sql, folder))
