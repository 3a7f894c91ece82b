"""Tables partitioned by day and meter hash bucket, so updates rewrite only the affected partitions."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Folder, Scratch
from meterproof.frames import (
    repartition_by_key_range,
    join_null_safe,
    run_concurrently,
    create_small_df,
)
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable

# Each partition key is a (day, bucket) pair.
PartitionKeys = frozenset[tuple[date, int]]

DEFAULT_BUCKETS = 4
_BUCKET_COLUMN = "meter_bucket"
_MARK = "_buckets-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark data file names contain the task number and the UUID of the write job.
_DATA_FILE_PATTERN = re.compile(
    rf"=([0-9-]{{10}})/{_BUCKET_COLUMN}=([0-9]+)/part-[0-9]+-([0-9a-f-]{{36}})[^/]*$"
)


def get_or_init_bucket_count(folder: Folder, requested_count: int | None = None) -> int:
    """Return the bucket count for the tables in ``folder``. The first call sets it permanently.

    About one bucket per 10,000 meters keeps each partition near one million readings.
    """
    stored_counts = [
        int(name.removeprefix(_MARK))
        for name in folder.names()
        if name.startswith(_MARK)
    ]
    if stored_counts and requested_count not in (None, stored_counts[0]):
        raise ValueError(
            f"the tables in {folder.path} have {stored_counts[0]} buckets, not {requested_count}"
        )
    count = (
        stored_counts[0]
        if stored_counts
        else DEFAULT_BUCKETS if requested_count is None else requested_count
    )
    if count < 1:
        raise ValueError(f"a table needs at least one bucket, got {count}")
    (folder / f"{_MARK}{count}").create()
    return count


class BucketedTable(ParquetTable):
    """A Parquet table at ``folder / name``, partitioned by day and ``meter_bucket``.

    Write methods scan their input repeatedly, so pass a materialized DataFrame. Use ``by_day`` to read whole days.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: str,
        day_column: str = "read_date",
        meter_column: str = "mtr_number",
    ) -> None:
        super().__init__(folder / name, schema, [day_column, _BUCKET_COLUMN])
        self.day_column = day_column
        self.by_day = DatePartitionedTable(self.folder, schema, day_column)
        self._bucket = F.pmod(
            F.xxhash64(F.col(meter_column).cast("string")),
            F.lit(get_or_init_bucket_count(folder)),
        )

    def parts_in(self, df: DataFrame) -> PartitionKeys:
        """Return the distinct partition keys in ``df``."""
        return frozenset(
            map(tuple, df.select(self.day_column, self._bucket).distinct().collect())
        )

    def read(self, partitions: PartitionKeys | None = None) -> DataFrame:
        """Read ``partitions``, or the whole table by default. Skips file listing for other partitions."""
        return (
            super().read()
            if partitions is None
            else self._read(self._folders(partitions))
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], keep: str | None = None
    ) -> None:
        """Upsert ``df`` on non-null keys. Rows that fail the ``keep`` predicate are treated as deletes."""
        partitions = self.parts_in(df)
        if not partitions:
            return
        unchanged = self.read(partitions).join(
            df.select(*keys), list(keys), "left_anti"
        )
        if keep is None:
            self._overwrite_partitions_of(
                unchanged.unionByName(df.select(*self.columns))
            )
            return
        with Scratch(df.sparkSession) as scratch:
            merged = scratch.keep(
                unchanged.unionByName(df.filter(keep).select(*self.columns))
            )
            self._overwrite_partitions_of(merged)
            run_concurrently(
                df.sparkSession,
                *(
                    partial(self._empty, *partition)
                    for partition in partitions - self.parts_in(merged)
                ),
            )

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose non-null key is not already in the table. Existing files are not rewritten."""
        if partitions := self.parts_in(df):
            self.append(
                df.join(self.read(partitions).select(*keys), list(keys), "left_anti")
            )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        order_by: Sequence[str],
    ) -> None:
        """Overwrite partitions with ``merge_fn`` applied to their existing rows plus ``df``, skipping unchanged ones.

        Among rows that differ only in the ``order_by`` columns, ``merge_fn`` must keep the greatest (nulls lowest).
        It must also group by ``partition_by``, so that the aggregation and the write share one shuffle.
        """
        partitions = self.parts_in(df)
        df = self._typed(df)
        changed_partitions = self._changed_parts(df, partitions, order_by)
        if not changed_partitions:
            self.folder.create()
            return
        if changed_partitions != partitions:
            partition_filter = create_small_df(
                df.sparkSession,
                changed_partitions,
                f"{self.day_column} date, {_BUCKET_COLUMN} bigint",
            )
            df = join_null_safe(
                df, F.broadcast(partition_filter), self.partition_by, "left_semi"
            )
        merged = merge_fn(
            repartition_by_key_range(
                self._typed(self.read(changed_partitions)).unionByName(df),
                self._key_without(order_by),
            )
        )
        writer = merged.select(*self.columns, _BUCKET_COLUMN).write.partitionBy(
            *self.partition_by
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.folder.path
        )

    def compact(
        self,
        partitions: PartitionKeys,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_writes: int,
    ) -> None:
        """Compact any of ``partitions`` with files from more than ``max_writes`` writes, using ``merge_fn``."""
        write_ids = defaultdict(set)
        for match in filter(
            None, map(_DATA_FILE_PATTERN.search, self.read(partitions).inputFiles())
        ):
            write_ids[date.fromisoformat(match[1]), int(match[2])].add(match[3])
        if fragmented := frozenset(
            partition for partition, ids in write_ids.items() if len(ids) > max_writes
        ):
            self._overwrite_partitions_of(merge_fn(self.read(fragmented)))

    def _key_without(self, order_by: Sequence[str]) -> list[str]:
        return [
            *self.partition_by,
            *(
                name
                for name in self.columns
                if name not in (self.day_column, *order_by)
            ),
        ]

    def _changed_parts(
        self, df: DataFrame, partitions: PartitionKeys, order_by: Sequence[str]
    ) -> PartitionKeys:
        """Return the partitions where a row in ``df`` has a new key or supersedes the stored row."""
        if not (folders := self._folders(partitions)):
            return partitions
        # Stored rows that sort below every incoming row can't supersede any, so in-order data skips the comparison.
        first_sort_field = df.schema[order_by[0]]
        min_value = df.agg(
            F.when(
                F.count(first_sort_field.name) == F.count("*"),
                F.min(first_sort_field.name),
            ).cast("string")
        ).first()[0]
        existing = self._typed(self._read(folders))
        if min_value is not None:
            existing = existing.filter(
                F.col(first_sort_field.name)
                >= F.lit(min_value).cast(first_sort_field.dataType)
            )
        if existing.isEmpty():
            return partitions
        keys = self._key_without(order_by)
        combined = existing.withColumn("is_stored", F.lit(True)).unionByName(
            df.withColumn("is_stored", F.lit(False))
        )
        max_per_key = (
            repartition_by_key_range(combined, keys)
            .groupBy(*keys)
            .agg(F.max(F.struct(*order_by, "is_stored")).alias("winner"))
        )
        changed_partitions = max_per_key.filter("NOT winner.is_stored").select(
            *self.partition_by
        )
        return frozenset(map(tuple, changed_partitions.distinct().collect()))

    def _typed(self, df: DataFrame) -> DataFrame:
        return super()._typed(df).withColumn(_BUCKET_COLUMN, self._bucket)

    def _day_folder(self, day: date | None) -> Folder:
        return self.folder / f"{self.day_column}={day or _NULL_PARTITION}"

    def _folders(self, partitions: PartitionKeys) -> list[Folder]:
        """Return the existing folders for ``partitions``, using the day folder if all its buckets are requested."""
        buckets_by_day, folders = defaultdict(set), []
        for day, bucket in partitions:
            buckets_by_day[day].add(f"{_BUCKET_COLUMN}={bucket}")
        for day, requested in buckets_by_day.items():
            folder = self._day_folder(day)
            if existing := set(folder.names()):
                folders += (
                    [folder]
                    if existing <= requested
                    else [folder / name for name in existing & requested]
                )
        return folders

    def _empty(self, day: date, bucket: int) -> None:
        empty_df = self._read([]).drop(self.day_column)
        empty_df.write.mode("overwrite").parquet(
            (self._day_folder(day) / f"{_BUCKET_COLUMN}={bucket}").path
        )
