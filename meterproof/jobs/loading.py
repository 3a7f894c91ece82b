"""Jobs that ingest raw feeds into tables. Rows that can't be loaded go to a quarantine table."""

from __future__ import annotations

import logging
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import run_concurrently, union_all
from meterproof.functions.clock import timestamp_to_date
from meterproof.operators import feeds, readings
from meterproof.operators.deliveries import FIELDS, parse_deliveries
from meterproof.operators.registry_history import (
    get_change_rejection_reason,
    merge_changes,
)
from meterproof.rules import Rules
from meterproof.sinks.buckets import BucketedTable
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.schemas import CHANGES, HES, MDM

log = logging.getLogger(__name__)

_LINE_KEYS = ["file_id", "line_no"]


class RowCountMismatchError(RuntimeError):
    """Raised when a job's input and output row counts don't reconcile."""


def _reconcile_row_counts(job_name: str, read_count: int, stored_count: int) -> None:
    if read_count != stored_count:
        raise RowCountMismatchError(
            f"{job_name}: {read_count} rows were read but {stored_count} are accounted for"
        )
    log.info("%s: all %d rows are accounted for", job_name, read_count)


def _with_date(df: DataFrame, date_column: str, timestamp_column: str) -> DataFrame:
    return df.withColumn(date_column, timestamp_to_date(timestamp_column))


class DeliveryStore:
    """Stores upstream readings from delivered CSV files by reading date and quarantines malformed lines."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.readings = DatePartitionedTable(
            folder / "delivered_readings",
            f"file_id bigint, line_no bigint, {HES.schema}, read_date date",
        )
        self.quarantine = DatePartitionedTable(
            folder / "unreadable_lines",
            "file_id bigint, line_no bigint, verdict string, raw_line string, received_on date",
            day_column="received_on",
        )
        self.loaded_files = ParquetTable(folder / "loaded_files", "file_id bigint")

    def load(self, files: DataFrame, require_energy: bool = True) -> int:
        """Load the files with a new ``file_id`` and return their total line count.

        Files are marked as loaded in the final step. If a load is interrupted, the next one rereads them
        and inserts only the missing lines.
        """
        new_files = files.join(self.loaded_files.read(), "file_id", "left_anti")
        is_malformed = F.col("verdict") != "loaded"
        storage_columns = {
            "raw_line": F.when(is_malformed, F.col("raw_line")),
            "read_date": timestamp_to_date("meter_time"),
            "received_on": F.when(is_malformed, timestamp_to_date("received_at")),
        }
        with Scratch(self.spark) as scratch:
            lines = scratch.keep(
                parse_deliveries(new_files, require_energy).withColumns(storage_columns)
            )
            line_count, read_dates, received_dates = lines.agg(
                F.count("*"), F.collect_set("read_date"), F.collect_set("received_on")
            ).first()
            if line_count:
                run_concurrently(
                    self.spark,
                    partial(
                        self.readings.insert_new,
                        lines.filter(~is_malformed),
                        _LINE_KEYS,
                        Days(read_dates),
                    ),
                    partial(
                        self.quarantine.insert_new,
                        lines.filter(is_malformed),
                        _LINE_KEYS,
                        Days(received_dates),
                    ),
                )
                self.loaded_files.append(lines.select("file_id").distinct())
        log.info("%d new lines read from delivered files", line_count)
        return line_count

    def lines(self) -> DataFrame:
        """Return every stored line with its ``verdict`` and, if it was loaded, its typed fields."""
        loaded = self.readings.read().withColumn("verdict", F.lit("loaded"))
        return union_all(loaded, self.quarantine.read()).select(
            *_LINE_KEYS, "verdict", *FIELDS
        )

    def added_to(self, hes: DataFrame, days: Days) -> DataFrame:
        """Return the union of ``hes`` and the delivered readings for ``days``."""
        return union_all(hes, self.readings.read(days)).select(*hes.columns)


def compact_hes(hes: DataFrame, folder: Folder, rules: Rules) -> DatePartitionedTable:
    """Write the upstream feed deduplicated to one row per successful reading, and reconcile row counts."""
    table = DatePartitionedTable(
        folder / "compact_readings",
        "meter_number string, meter_time timestamp_ntz, read_date date, energy_wh int,"
        " first_received_at timestamp_ntz, copies bigint",
    )
    write = partial(table.overwrite, readings.compact_readings(hes, rules))
    success_count, _ = run_concurrently(
        folder.spark, feeds.select_hes_successes(hes, rules).count, write
    )
    _reconcile_row_counts(
        "compaction", success_count, table.read().agg(F.sum("copies")).first()[0] or 0
    )
    return table


class IntervalStore:
    """Stores the current version of each downstream interval, partitioned by interval date and bucketed by meter."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.intervals = BucketedTable(
            folder, "current_intervals", f"{MDM.schema}, time_date date", "time_date"
        )
        self.quarantine = BucketedTable(
            folder,
            "keyless_intervals",
            f"{MDM.schema}, copies bigint, load_date date",
            "load_date",
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch, rewriting only the partitions it changes.

        The latest version of each interval is kept, so merging is idempotent and order-independent. Rows
        with a null key column are quarantined, each with its maximum number of copies in any single batch.
        """
        batch = feeds.with_string_date_keys(batch).select(*MDM.columns)
        has_null_key = reduce(
            or_, (F.col(name).isNull() for name in readings.INTERVAL_KEY)
        )
        run_concurrently(
            self.spark,
            lambda: self._merge_intervals(batch.filter(~has_null_key)),
            lambda: self._set_aside(batch.filter(has_null_key)),
        )

    def _merge_intervals(self, df: DataFrame) -> None:
        select_latest = partial(
            readings.current_intervals, by=self.intervals.partition_by
        )
        versions = _with_date(
            readings.nullify_unversioned_energy(df), "time_date", "lp_time"
        )
        self.intervals.merge(versions, select_latest, readings.INTERVAL_VERSION_ORDER)

    def _set_aside(self, df: DataFrame) -> None:
        def select_max_copies(copy_counts: DataFrame) -> DataFrame:
            return copy_counts.groupBy(*self.quarantine.partition_by, *MDM.columns).agg(
                F.max("copies").alias("copies")
            )

        copy_counts = df.groupBy(*MDM.columns).agg(F.count("*").alias("copies"))
        self.quarantine.merge(
            _with_date(copy_counts, "load_date", "loaded_at"),
            select_max_copies,
            ["copies"],
        )

    def read(self) -> DataFrame:
        """Return the current intervals with the downstream table's schema."""
        return self.intervals.read().select(*MDM.columns)


def screen_mdm(registry: DataFrame, mdm: DataFrame, folder: Folder) -> DataFrame:
    """Store clean downstream rows by day and quarantine the rest unchanged, with their ``verdict``.

    Both outputs are written in one pass: ``screened_intervals/lot=clean`` is partitioned by booking date,
    and ``lot=quarantine`` by load date, since its day keys may be malformed.

    Returns the stored row count and distinct meter count for each load date and verdict.
    """
    schema = f"{MDM.schema}, verdict string, lot string, day date"
    split_by = ["mtr_number", "lp_time", "loaded_at"]
    table = ParquetTable(
        folder / "screened_intervals",
        schema,
        partition_by=["lot", "day"],
        split_by=split_by,
    )
    is_clean = F.col("verdict") == "clean"
    partition_columns = {
        "lot": F.when(is_clean, "clean").otherwise("quarantine"),
        "day": F.when(is_clean, F.col("read_date")).otherwise(
            timestamp_to_date("loaded_at")
        ),
    }
    validated = readings.validate_mdm_rows(
        registry, feeds.with_string_date_keys(mdm).select(*MDM.columns)
    )
    table.overwrite(validated.withColumns(partition_columns))
    stored = table.read()
    _reconcile_row_counts(
        "screening", *run_concurrently(folder.spark, mdm.count, stored.count)
    )
    return (
        _with_date(stored, "load_date", "loaded_at")
        .groupBy("load_date", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("mtr_number").alias("meters"),
        )
    )


def update_registry(
    registry: DataFrame, changes: DataFrame, folder: Folder
) -> ParquetTable:
    """Store the registry with all changes applied, and quarantine the changes that can't be applied."""
    registry_table = ParquetTable(
        folder / "current_registry",
        "mtr_number string, record_status int, mtr_installed_date date, mtr_entry_type string,"
        " change_id bigint",
    )
    with Scratch(registry.sparkSession) as scratch:
        # Stage the result first, so that a failed merge leaves the stored registry unchanged.
        registry_table.overwrite(scratch.keep(merge_changes(registry, changes)))
    rejected = changes.withColumn("verdict", get_change_rejection_reason()).filter(
        F.col("verdict").isNotNull()
    )
    ParquetTable(
        folder / "rejected_changes", f"{CHANGES.schema}, verdict string"
    ).overwrite(rejected)
    return registry_table
