"""Streaming jobs that report completed downstream meter-days and finalize daily counts on schedule."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import ONE_DAY, Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import (
    METER_DAY_KEYS,
    run_concurrently,
    create_small_df,
    union_all,
)
from meterproof.functions import clock
from meterproof.jobs.incremental import ReadingBitmapStore
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.operators.blocks import aggregate_by_reading
from meterproof.operators.registry import get_active_meters, build_meter_profiles
from meterproof.operators.skew import join_lookup
from meterproof.rules import Rules
from meterproof.sinks.buckets import BucketedTable
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.schemas import MDM
from meterproof.streaming.base import StreamJob

_MAX_DAILY_QUOTA = clock.DAY // clock.QUARTER_HOUR


class DayCompletionJob(StreamJob):
    """Appends one notification per active meter-day, in the batch where it reaches the meter's quota."""

    feeds = (MDM,)

    def __init__(self, folder: Folder, registry: DataFrame, rules: Rules) -> None:
        super().__init__(folder)
        self.quotas = build_meter_profiles(registry, rules).select(
            "mtr_number", "quota"
        )
        self.seen = ReadingBitmapStore(folder)
        self.notices = BucketedTable(
            folder,
            "notices",
            "read_date date, mtr_number string, quota int, completed_at timestamp_ntz",
        )

    def prepare(self, mdm: DataFrame) -> DataFrame:
        return bitmaps.encode_mdm_rows(
            mdm.filter(F.col("lp_time").isNotNull()), by=["loaded_at"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            batch_bitmaps = scratch.keep(
                bitmaps.with_booking_date(bitmaps.merge(batch))
            )
            partitions = self.seen.parts_in(batch_bitmaps)
            stored_bitmaps = bitmaps.merge(
                self.seen.touched_by(batch_bitmaps, partitions).select(
                    *BITMAP_KEY, "mdm_bits"
                )
            )
            self.notices.insert_new(
                scratch.keep(self._completions(batch_bitmaps, stored_bitmaps)),
                METER_DAY_KEYS,
            )
            self.seen.remember(
                bitmaps.merge(batch_bitmaps.drop("loaded_at")), partitions
            )

    def _completions(
        self, batch_bitmaps: DataFrame, stored_bitmaps: DataFrame
    ) -> DataFrame:
        """Return the meter-days that reach their quota in this batch, with the load time at which they did."""
        new_counts = (
            aggregate_by_reading(
                bitmaps.find_new_timestamps(batch_bitmaps, stored_bitmaps),
                "read_date",
                completed_at="min(loaded_at)",
            )
            .groupBy(*METER_DAY_KEYS, "completed_at")
            .agg(F.count("*").alias("gained"))
        )
        stored_counts = stored_bitmaps.groupBy(*METER_DAY_KEYS).agg(
            F.sum(F.bit_count("mdm_bits")).alias("held")
        )
        meter_day_window = Window.partitionBy(*METER_DAY_KEYS).orderBy("completed_at")
        running_total = F.zeroifnull("held") + F.col("gained_so_far")
        quota = F.col("quota")
        # Each load adds at least one interval, so a load ranked beyond the maximum quota can't complete a day.
        # Spark applies this limit before the shuffle, which bounds the size of a skewed meter-day.
        return (
            new_counts.withColumn("place", F.row_number().over(meter_day_window))
            .filter(F.col("place") <= _MAX_DAILY_QUOTA)
            .withColumn("gained_so_far", F.sum("gained").over(meter_day_window))
            .join(stored_counts, METER_DAY_KEYS, "left")
            .join(self.quotas, "mtr_number")
            .filter(
                (running_total >= quota) & (running_total - F.col("gained") < quota)
            )
            .select(*self.notices.columns)
        )

    def read(self) -> DataFrame:
        return self.notices.read()


class DayClosingJob(StreamJob):
    """Finalizes each day's downstream counts at a cutoff on the next day, and routes later rows to ``late_rows``.

    A day's counts are written once, when the feed passes its cutoff. A row that was loaded on time but lands
    after the counts are written is also treated as late. The ``late_rows`` table shows which days are worth
    revalidating.
    """

    feeds = (MDM,)

    def __init__(
        self,
        folder: Folder,
        registry: DataFrame,
        rules: Rules,
        closes_at: timedelta = timedelta(hours=6),
    ) -> None:
        super().__init__(folder)
        self.registry, self.rules = registry, rules
        self.open_for = ONE_DAY + closes_at
        self.seen = ReadingBitmapStore(folder)
        self.closed = DatePartitionedTable(
            folder / "closed_counts",
            "read_date date, mtr_number string, blp_cnt bigint",
        )
        self.late_rows = ParquetTable(
            folder / "late_rows", f"{MDM.schema}, read_date date"
        )
        self._closings = ParquetTable(
            folder / "closings", "batch_id bigint, closed_through date"
        )

    def prepare(self, mdm: DataFrame) -> DataFrame:
        last_closed_day = clock.micros_to_date(
            clock.to_micros("loaded_at") - clock.duration_to_micros(self.open_for)
        )
        return mdm.withColumn("closed_through", last_closed_day)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Use only closings from earlier batches, so a retry splits late and on-time rows as the first attempt did.
        previous_closings = self._closings.read().filter(F.col("batch_id") < batch_id)
        watermark = (
            previous_closings.agg(F.max("closed_through")).first()[0] or date.min
        )
        batch = batch.withColumn(
            "closed_through",
            F.greatest("closed_through", F.expr(f"DATE '{watermark}'")),
        )
        _, new_watermark = run_concurrently(
            self.spark,
            lambda: self._divert(batch, batch_id),
            lambda: self._count(batch),
        )
        if new_watermark and new_watermark > watermark:
            self._close(new_watermark, batch_id)

    def _divert(self, batch: DataFrame, batch_id: int) -> None:
        """Write late rows to a per-batch partition, which a retry of the batch overwrites."""
        late_df = batch.withColumn("read_date", feeds.parse_booking_date(batch)).filter(
            "read_date <= closed_through"
        )
        batch_partition = ParquetTable(
            self.late_rows.folder / f"batch={batch_id}", self.late_rows.schema
        )
        batch_partition.overwrite(
            join_lookup(
                late_df, get_active_meters(self.registry, self.rules), ["mtr_number"]
            )
        )

    def _count(self, batch: DataFrame) -> date | None:
        """Add on-time rows to the bitmap store and return the latest day whose cutoff the feed has passed."""
        with Scratch(self.spark) as scratch:
            batch_bitmaps = scratch.keep(
                bitmaps.build_mdm_bitmaps(batch, by=["closed_through"])
            )
            on_time_bitmaps = batch_bitmaps.filter("read_date > closed_through")
            self.seen.remember(on_time_bitmaps, self.seen.parts_in(on_time_bitmaps))
            return batch_bitmaps.agg(F.max("closed_through")).first()[0]

    def finish(self) -> None:
        if days := self._open_days():
            self._close(days.last, batch_id=-1)

    def _open_days(self) -> Days:
        return self.seen.by_day.stored_days() - self.closed.stored_days()

    def _close(self, end_date: date, batch_id: int) -> None:
        if days := Days(day for day in self._open_days() if day <= end_date):
            daily_counts = counts.aggregate_by_meter_day(
                bitmaps.merge(self.seen.by_day.read(days)), self.rules
            )
            self.closed.replace(
                counts.filter_active_meters(daily_counts, self.registry, self.rules),
                days,
            )
        self._closings.append(
            create_small_df(self.spark, [(batch_id, end_date)], self._closings.schema)
        )

    def read(self) -> DataFrame:
        """Return the finalized count and the number of late rows for each closed meter-day."""
        late_df = self.late_rows.read().select(
            *METER_DAY_KEYS, F.lit(True).alias("late")
        )
        return (
            union_all(self.closed.read(), late_df)
            .groupBy(*METER_DAY_KEYS)
            .agg(
                F.zeroifnull(F.max("blp_cnt")).alias("blp_cnt"),
                F.count("late").alias("late_rows"),
            )
        )
