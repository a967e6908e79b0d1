"""Merge-on-read tables that support upserts by key, stored as native Spark bucketed tables.

The base data and all updates use the same hash buckets, so Spark knows that all versions of a key are in the same
partition. Merging, joining a batch of any size and compacting therefore do not shuffle the stored rows, and a lookup
reads only the buckets that its keys hash to. Stored rows are shuffled only by a compaction that changes the bucketing
or has to detect hot keys.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    rank,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructType

from kintrace import schemas
from kintrace.operators.shape import cast_to_schema, create_empty_table
from kintrace.storage.versioned import TableVersion, VersionedTable
from kintrace.storage.workspace import materialize_if_needed, estimate_size_bytes

_METADATA_SCHEMA = schemas.columns(
    _cleared=BooleanType(), _version=schemas.INT, _salt=schemas.INT
)
# Spark appends the bucket ID to the name of each bucket file.
_BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"
_BUCKET_BYTES = 32 << 20
# Keys with fewer rows than this are not worth salting, even if they exceed the average bucket size.
_MIN_HOT_KEY_ROWS = 10_000


class BucketedTable(VersionedTable):
    """A table upserted by `key` and looked up by `index`, a subset of the key columns (all of them by default).

    An update writes only the changed rows. Once `max_folders` is exceeded, updates are compacted into the base. Each
    full rewrite uses `buckets` buckets (derived from the table size by default) and salts any index value that
    exceeds the average bucket size, spreading it across all buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        index: Sequence[str] = (),
        buckets: int | None = None,
        max_folders: int = 24,
    ):
        super().__init__(spark, path, schema, max_folders)
        self.key = list(key)
        self.index = list(index or key)
        self._buckets = buckets
        self._stored_schema = schemas.concat_schemas(self.schema, _METADATA_SCHEMA)
        self._declared = lru_cache(1)(self._declare)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.version()
        return self._merged(self._stored(version), version)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose index matches `keys_df`, which is read twice and should be materialized."""
        version = self.version()
        if not version.folders:
            return self.read(version)
        keys_df = keys_df.select(
            *[col(name).cast(self.schema[name].dataType) for name in self.index]
        )
        buckets = version.notes["buckets"]
        bucket_columns = self._bucket_columns(version)
        if version.notes["crowds"]:
            max_salt = when(self._is_crowd(version), buckets - 1).otherwise(0)
            keys_df = keys_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        (bucket_ids,) = keys_df.agg(
            collect_set(pmod(F.hash(*bucket_columns), lit(buckets)))
        ).collect()[0]
        return self._merged(
            self._stored(version, bucket_ids).join(
                keys_df, bucket_columns, "left_semi"
            ),
            version,
        )

    def update(
        self, df: DataFrame, cleared: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Upsert `df` by key, and delete the keys in `cleared` that are not in `df`."""
        self.commit(self.stage_update(df, cleared), **metadata)

    def stage_update(
        self, df: DataFrame, cleared: DataFrame | None = None
    ) -> TableVersion:
        """Stage an upsert. It is not visible to readers until the returned version is committed."""
        version = self.version()
        if not version.folders:
            return self.stage_replacement(df, version)
        changes_df = cast_to_schema(df, self.schema)
        if cleared is not None:
            tombstones_df = cleared.select(*self.key, lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        staged = version.successor()
        staged = replace(
            staged, updates=[*staged.updates, *self._write(changes_df, staged)]
        )
        return (
            self.stage_replacement(self.read(staged), version)
            if len(staged.folders) > self._max_folders
            else staged
        )

    def stage_replacement(
        self, df: DataFrame, parent_version: TableVersion | None = None
    ) -> TableVersion:
        may_be_skewed = self.index != self.key
        df = (
            materialize_if_needed(cast_to_schema(df, self.schema))
            if may_be_skewed
            else df
        )
        buckets = self._buckets or self._buckets_for(df)
        hot_key_hashes = self._crowds(df, buckets) if may_be_skewed else []
        return super().stage_replacement(
            df,
            (parent_version or self.version()).noting(
                buckets=buckets, crowds=hot_key_hashes
            ),
        )

    def stage_append(
        self, df: DataFrame, parent_version: TableVersion | None = None
    ) -> TableVersion:
        raise ValueError("a table with a key takes new rows through update")

    def _layout(self) -> dict[str, Any]:
        return {"kind": "bucketed", "key": self.key, "index": self.index}

    def _buckets_for(self, df: DataFrame) -> int:
        """Choose a bucket count from the data size, clamped between the core count and the shuffle partition count.

        The size-based count is a power of two so that it rarely changes.
        """
        buckets_by_size = 1 << (estimate_size_bytes(df) // _BUCKET_BYTES).bit_length()
        cores = self.spark.sparkContext.defaultParallelism
        return min(
            max(buckets_by_size, cores),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def _crowds(self, df: DataFrame, buckets: int) -> list[int]:
        """Return the hashes of hot keys: index values with more rows than an average bucket (fewer than `buckets`)."""
        total_rows = df.count()
        if total_rows <= _MIN_HOT_KEY_ROWS:
            return []
        counts_df = df.groupBy(xxhash64(*self.index)).count()
        return [
            key_hash
            for key_hash, _ in counts_df.where(
                col("count") > max(total_rows // buckets, _MIN_HOT_KEY_ROWS)
            ).collect()
        ]

    def _is_crowd(self, version: TableVersion) -> Column:
        return xxhash64(*self.index).isin(version.notes["crowds"])

    def _bucket_columns(self, version: TableVersion) -> list[str]:
        return [*self.index, "_salt"] if version.notes.get("crowds") else self.index

    def _merged(self, stored_df: DataFrame, version: TableVersion) -> DataFrame:
        """Return the rows from the latest write of each key, excluding tombstones."""
        if version.updates:
            key_window = Window.partitionBy(
                *dict.fromkeys([*self._bucket_columns(version), *self.key])
            )
            stored_df = stored_df.withColumn(
                "_age", rank().over(key_window.orderBy(desc("_version")))
            )
            stored_df = stored_df.where("_age = 1 AND _cleared IS NULL")
        return cast_to_schema(
            stored_df.drop("_age", *_METADATA_SCHEMA.names), self.schema
        )

    def _stored(
        self, version: TableVersion, buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not version.folders or buckets == []:
            return create_empty_table(self.spark, self._stored_schema)
        stored_df = self._declared(
            ",".join(version.folders),
            version.notes["buckets"],
            *self._bucket_columns(version),
        )
        if buckets is None or len(buckets) == version.notes["buckets"]:
            return stored_df
        return stored_df.where(f"{_BUCKET_ID_EXPR} IN ({', '.join(map(str, buckets))})")

    def _declare(self, folders: str, buckets: int, *bucket_columns: str) -> DataFrame:
        location = (
            self._path(f"{{{folders}}}").replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self._stored_schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(bucket_columns)}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def _write(self, df: DataFrame, staged: TableVersion) -> list[str]:
        folder = self._begin(staged)
        buckets = staged.notes["buckets"]
        bucket_columns = self._bucket_columns(staged)
        salt = when(
            self._is_crowd(staged), pmod(F.hash(*self.key), lit(buckets))
        ).otherwise(0)
        df = cast_to_schema(df, self._stored_schema).withColumns(
            {"_version": lit(staged.number), "_salt": salt}
        )
        writer = (
            df.repartition(buckets, *bucket_columns)
            .write.format("parquet")
            .bucketBy(buckets, *bucket_columns)
        )
        with self._catalog_entry() as table_name:
            writer.sortBy(*bucket_columns).saveAsTable(
                table_name, path=self._path(folder)
            )
        return [folder]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through the catalog. The table is external, so its files and any DataFrames
        that read it remain valid after the drop.
        """
        table_name = f"spark_catalog.default.kintrace_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
