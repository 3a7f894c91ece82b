"""Archive old upstream rows once their entire meter-day is confirmed downstream."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import METER_DAY_KEYS, repartition_by_key_range, union_all
from meterproof.functions.bits import bitmap_difference
from meterproof.functions.clock import timestamp_to_date
from meterproof.functions.predicates import is_incomplete, is_successful
from meterproof.jobs.loading import RowCountMismatchError
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.skew import splittable_join
from meterproof.rules import Rules
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.schemas import HES

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["meter_number", "read_date"]
_READING = ["meter_number", "meter_time", "received_at"]


class UpstreamStore:
    """A working copy of the upstream table and its archive, both partitioned by reading date."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.kept = DatePartitionedTable(
            folder / "kept_readings", f"{HES.schema}, read_date date", split_by=_READING
        )
        self.archive = DatePartitionedTable(
            folder / "archived_readings", self.kept.schema, split_by=_READING
        )
        self.held_back = ParquetTable(
            folder / "held_back", "meter_number string, read_date date, reason string"
        )

    def copy_from(self, hes: DataFrame) -> None:
        """Overwrite the working copy with ``hes``. Rows with a null timestamp go to the null date partition."""
        self.kept.overwrite(
            hes.withColumn("read_date", timestamp_to_date("meter_time"))
        )

    def archive_before(self, cutoff: date, mdm: DataFrame, rules: Rules) -> int:
        """Archive the eligible meter-days before ``cutoff`` and return the number of rows moved.

        A meter-day is archived in full, including failures and duplicates, if it is complete downstream and all
        its successful timestamps are present there. Rows are deleted from the working copy only after they are
        verified in the archive. Only missing copies of a row are appended, so an interrupted run is safe to retry.
        """
        days = Days(day for day in self.kept.stored_days() if day < cutoff)
        with Scratch(self.spark) as scratch:
            eligibility_df = scratch.keep(self._judged(days, mdm, rules))
            self.held_back.overwrite(eligibility_df.filter("reason IS NOT NULL"))
            eligible_keys_df = eligibility_df.filter("reason IS NULL").select(
                *_KEY_COLUMNS
            )
            if not (days := self.kept.days_in(eligible_keys_df)):
                return 0
            # A shuffle hash join holds only the meter-day keys in memory; a sort-merge join would sort all their rows.
            archive_flags_df = eligible_keys_df.withColumn("moves", F.lit(True)).hint(
                "shuffle_hash"
            )
            joined_df = scratch.keep(
                splittable_join(
                    self.kept.read(days), archive_flags_df, _KEY_COLUMNS, "left"
                )
            )
            to_archive_df = joined_df.filter("moves")
            is_initial_load = not (days & self.archive.stored_days())
            self.archive.append(
                to_archive_df
                if is_initial_load
                else scratch.keep(self._unarchived(to_archive_df, days))
            )
            if missing_count := self._unarchived(to_archive_df, days).count():
                raise RowCountMismatchError(
                    f"archiving: {missing_count} rows did not reach the archive, so none was removed"
                )
            self.kept.replace(joined_df.filter("moves IS NULL"), days)
            archived_count = to_archive_df.count()
        log.info("%d rows moved to the archive", archived_count)
        return archived_count

    def _judged(self, days: Days, mdm: DataFrame, rules: Rules) -> DataFrame:
        """Return each stored meter-day in ``days`` with the ``reason`` it can't be archived, or null if it can."""
        attempts_df = feeds.select_hes_attempts(self.kept.read(days))
        hes_bitmaps_df = bitmaps.encode_timestamps(
            attempts_df, "tried_bits", hes_bits=is_successful(rules)
        )
        reason = F.when(
            is_incomplete(F.zeroifnull(counts.count_mdm_intervals(rules)), rules),
            "incomplete",
        ).when(
            F.bool_or(bitmap_difference("hes_bits", "mdm_bits") != 0), "untransferred"
        )
        return (
            bitmaps.merge(hes_bitmaps_df, bitmaps.build_mdm_bitmaps(mdm, days))
            .groupBy(*METER_DAY_KEYS)
            .agg(reason.alias("reason"), F.count("tried_bits").alias("tried"))
            .filter("tried > 0")
            .select(F.col("mtr_number").alias("meter_number"), "read_date", "reason")
        )

    def _unarchived(self, df: DataFrame, days: Days) -> DataFrame:
        """Return the rows of ``df`` missing from the archive, preserving duplicates (multiset difference).

        Equivalent to ``exceptAll``, but that aggregates before the shuffle, so each task would buffer its whole input.
        """
        columns = self.archive.columns
        expected_df = df.select(*columns)
        archived_df = self.archive.read(days)
        combined_df = union_all(
            expected_df.withColumn("copies", F.lit(1)),
            archived_df.withColumn("copies", F.lit(-1)),
        )
        return (
            repartition_by_key_range(combined_df, ["read_date", *_READING])
            .groupBy(*columns)
            .agg(F.sum("copies").alias("lacking"))
            .filter("lacking > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "lacking")))
            .select(*columns)
        )

    def contents(self, cutoff: date) -> DataFrame:
        """Return each meter-day's row counts in both tables and its ``disposition``, given the last run's ``cutoff``."""
        disposition = (
            F.when(
                F.col("meter_number").isNull() | F.col("read_date").isNull(), "unplaced"
            )
            .when(F.col("read_date") >= cutoff, "recent")
            .otherwise(F.coalesce(F.max("reason"), F.lit("archived")))
        )
        tables = {"kept_rows": self.kept, "archived_rows": self.archive}
        row_counts = (
            table.read().groupBy(*_KEY_COLUMNS).agg(F.count("*").alias(name))
            for name, table in tables.items()
        )
        return (
            union_all(*row_counts, self.held_back.read())
            .groupBy(*_KEY_COLUMNS)
            .agg(
                disposition.alias("disposition"),
                *(F.zeroifnull(F.sum(name)).alias(name) for name in tables),
            )
        )
