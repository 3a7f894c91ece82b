"""Parquet tables with a declared schema, written with Spark's built-in save modes.

Spark commits a write only when all its tasks have succeeded, so a lost executor leaves no partial
output. Every method except ``append`` is idempotent. Concurrent writes to the same table are not
supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterproof.days import Days
from meterproof.folders import Folder
from meterproof.frames import repartition_by_key_range, join_null_safe, create_small_df
from meterproof.functions.day_keys import date_in_days


class ParquetTable:
    """A Parquet table that reads as empty until it is first written.

    Set ``split_by`` for a partitioned table of individual readings. Large partitions are then range-partitioned on
    those columns at write time (see ``frames.repartition_by_key_range``), regardless of the number of input files.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: Sequence[str] = (),
        split_by: Sequence[str] = (),
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.split_by = tuple(split_by)
        self._fields = StructType.fromDDL(schema)

    @property
    def columns(self) -> list[str]:
        return self._fields.names

    def read(self) -> DataFrame:
        """Read the rows stored at the time of the call."""
        return self._read([self.folder] if self.folder.exists() else [])

    def append(self, df: DataFrame) -> None:
        """Append ``df``. As with all writes, it is cast to the table schema and extra columns are dropped."""
        self._writer(df).mode("append").parquet(self.folder.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.folder.path)

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_small_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *self.columns
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._fields
        )
        return df.selectExpr(*casts).toDF(*self.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._typed(df)
        if not self.partition_by:
            return df.write
        if self.split_by:
            return repartition_by_key_range(
                df, [*self.partition_by, *self.split_by]
            ).write.partitionBy(*self.partition_by)
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        return df.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        )

    def _overwrite_partitions_of(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)


class DatePartitionedTable(ParquetTable):
    """A table partitioned by day, so that jobs read and rewrite only the affected partitions.

    Methods that update specific days evaluate their input twice: once to find the days and once to
    write the rows. Pass a materialized DataFrame to avoid expensive recomputation.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        day_column: str = "read_date",
        split_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, schema, [day_column], split_by)
        self.day_column = day_column

    def stored_days(self) -> Days:
        """Return the days that have a partition folder, including empty partitions."""
        pattern = re.compile(rf"{self.day_column}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})")
        matches = (pattern.fullmatch(name) for name in self.folder.names())
        return Days(date.fromisoformat(match[1]) for match in matches if match)

    def days_in(self, df: DataFrame) -> Days:
        """Return the distinct days in ``df``."""
        return Days(df.agg(F.collect_set(self.day_column)).first()[0])

    def read(self, days: Days | None = None) -> DataFrame:
        """Read ``days``, or the whole table by default. Skips file listing for other partitions."""
        if days is None:
            return super().read()
        return self._read([self._day_folder(day) for day in days & self.stored_days()])

    def replace(self, df: DataFrame, days: Days) -> None:
        """Overwrite only the partitions for ``days``, truncating any that have no rows in ``df``."""
        df = df.filter(date_in_days(self.day_column, days))
        existing_days = days & self.stored_days()
        days_to_truncate = existing_days - self.days_in(df) if existing_days else Days()
        self._overwrite_partitions_of(df)
        for day in days_to_truncate:
            empty_df = self._read([]).drop(self.day_column)
            empty_df.write.mode("overwrite").parquet(self._day_folder(day).path)

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the affected partitions with ``merge_fn`` applied to their existing rows plus ``df``."""
        if days := self.days_in(df):
            self._overwrite_partitions_of(
                merge_fn(self.read(days).unionByName(self._typed(df)))
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, using null-safe matching."""
        if days := self.days_in(df):
            unchanged = join_null_safe(
                self.read(days), df.select(*keys), keys, "left_anti"
            )
            self._overwrite_partitions_of(unchanged.unionByName(self._typed(df)))

    def insert_new(self, df: DataFrame, keys: Sequence[str], days: Days) -> None:
        """Append rows with new keys without rewriting existing files. All rows must fall within ``days``."""
        if days:
            self.append(
                join_null_safe(df, self.read(days).select(*keys), keys, "left_anti")
            )

    def _day_folder(self, day: date) -> Folder:
        return self.folder / f"{self.day_column}={day.isoformat()}"
