"""Streaming alerts for overdue HES-to-MDM transfers, silent meters and head-end failure rates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import (
    METER_DAY_KEYS,
    run_concurrently,
    create_small_df,
    union_all,
)
from meterproof.functions import clock
from meterproof.functions.bits import bitmap_anchor, holds, bitmap_difference
from meterproof.functions.predicates import is_failed, is_successful
from meterproof.jobs.incremental import ReadingBitmapStore
from meterproof.operators import bitmaps, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.operators.blocks import aggregate_by_reading
from meterproof.operators.counts import filter_active_meters
from meterproof.operators.registry import get_active_meters, get_meter_vendors
from meterproof.operators.skew import join_lookup
from meterproof.rules import Rules
from meterproof.sinks.buckets import BucketedTable
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.schemas import HES, MDM
from meterproof.streaming.base import BatchStateTable, StreamJob

log = logging.getLogger(__name__)


class _FeedProgress(NamedTuple):
    """The arrival-time watermarks of both feeds, and the number of times readings have been evaluated.

    ``backlog`` holds the earliest arrival time of the upstream batch deferred in each slot, or None for a free slot.
    """

    hes_start: datetime | None = None
    hes_now: datetime | None = None
    mdm_now: datetime | None = None
    judgements: int = 0
    backlog: Sequence[datetime | None] = ()

    @property
    def mdm_silent_since(self) -> datetime | None:
        return self.mdm_now or self.hes_start

    def is_stalled(self, max_lag: timedelta) -> bool:
        return (
            self.hes_now is not None and self.hes_now - self.mdm_silent_since > max_lag
        )


class OverdueTransferJob(StreamJob):
    """Appends an alert for each active meter's reading not loaded downstream ``within`` a given time of arrival.

    A deadline expires only once the downstream watermark passes it, so feed lag alone raises no false alert.
    If the lag exceeds ``within``, the stall is recorded once in ``stalls``. Each upstream batch is then deferred
    until its earliest deadline expires, so a long outage doesn't make later batches more expensive. Other
    pending readings are carried over in state between batches. Resolved readings are stored as one bit each,
    which prevents a resend from raising a duplicate alert.
    """

    feeds = (HES, MDM)
    _READING = "read_date date, mtr_number string, micros bigint, received_at timestamp_ntz, loaded_at timestamp_ntz"
    _FEEDS = (
        "hes_start timestamp_ntz, hes_now timestamp_ntz, mdm_now timestamp_ntz, judgements bigint,"
        " backlog array<timestamp_ntz>"
    )

    def __init__(
        self,
        folder: Folder,
        registry: DataFrame,
        rules: Rules,
        within: timedelta = timedelta(hours=6),
    ) -> None:
        super().__init__(folder)
        self.registry = registry
        self.rules = rules
        self.within = within
        self.decided = ReadingBitmapStore(folder)
        self.undecided = BatchStateTable(folder / "undecided", self._READING)
        self._feeds = BatchStateTable(folder / "feeds", self._FEEDS)
        alert_schema = "mtr_number string, meter_time timestamp_ntz, first_received_at timestamp_ntz, read_date date"
        self.alerts = BucketedTable(folder, "alerts", alert_schema)
        stall_schema = (
            "silent_since timestamp_ntz, noticed_at timestamp_ntz, silent_on date"
        )
        self.stalls = DatePartitionedTable(folder / "stalls", stall_schema, "silent_on")

    def prepare(self, hes: DataFrame, mdm: DataFrame) -> DataFrame:
        return union_all(
            feeds.select_hes_successes(hes, self.rules).select(
                "mtr_number", "micros", "received_at"
            ),
            feeds.select_mdm_by_time(mdm).select("mtr_number", "micros", "loaded_at"),
        ).withColumn("read_date", clock.micros_to_date("micros"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous = _FeedProgress(*self._feeds.before(batch_id).first() or ())
        hes_min, hes_max, mdm_max = batch.agg(
            F.min("received_at"), F.max("received_at"), F.max("loaded_at")
        ).first()
        current = previous._replace(
            hes_start=previous.hes_start or hes_min,
            hes_now=max(filter(None, (previous.hes_now, hes_max)), default=None),
            mdm_now=max(filter(None, (previous.mdm_now, mdm_max)), default=None),
        )
        if current.is_stalled(self.within) and not previous.is_stalled(self.within):
            self._report_stall(current.mdm_silent_since, current.hes_now)
        due_slots = [
            slot
            for slot, received_at in enumerate(previous.backlog)
            if self._is_due(received_at, current)
        ]
        backlog = [
            None if slot in due_slots else received_at
            for slot, received_at in enumerate(previous.backlog)
        ]
        can_defer = (
            hes_min is not None
            and previous.is_stalled(self.within)
            and not self._is_due(hes_min, current)
        )
        if can_defer:
            # Don't reuse a slot freed by this batch, because a retry of the batch must read it again.
            slot = [*previous.backlog, None].index(None)
            self._backlog(slot).overwrite(batch.filter(F.col("loaded_at").isNull()))
            backlog[slot : slot + 1] = [hes_min]
            batch = batch.filter(F.col("loaded_at").isNotNull())
        if mdm_max is not None or not can_defer:
            self._decide(union_all(batch, self._waiting(current, due_slots)), current)
            current = current._replace(judgements=current.judgements + 1)
        self._feeds.save(
            create_small_df(
                self.spark, [current._replace(backlog=backlog)], self._FEEDS
            ),
            batch_id,
        )

    def finish(self) -> None:
        progress = _FeedProgress(*self._feeds.latest().first() or ())
        pending = self._waiting(
            progress,
            [slot for slot, received_at in enumerate(progress.backlog) if received_at],
        )
        with Scratch(self.spark) as scratch:
            hes_readings = scratch.keep(
                self._judged(pending, None, None).filter(
                    F.col("received_at").isNotNull()
                )
            )
            self._alert(self._not_yet_decided(hes_readings), scratch)

    def _backlog(self, slot: int) -> ParquetTable:
        return ParquetTable(self.folder / "backlog" / str(slot), self._READING)

    def _is_due(self, received_at: datetime | None, progress: _FeedProgress) -> bool:
        return (
            None not in (received_at, progress.mdm_now)
            and progress.mdm_now - received_at > self.within
        )

    def _waiting(self, progress: _FeedProgress, slots: Sequence[int]) -> DataFrame:
        paths = [self._backlog(slot).folder.path for slot in slots]
        pending = self.undecided.before(progress.judgements)
        return (
            pending.union(self.spark.read.schema(self._READING).parquet(*paths))
            if paths
            else pending
        )

    def _report_stall(self, since: datetime, detected_at: datetime) -> None:
        log.warning(
            "the downstream feed stands at %s, while upstream has reached %s",
            since,
            detected_at,
        )
        stall_df = create_small_df(
            self.spark, [(since, detected_at, since.date())], self.stalls.schema
        )
        self.stalls.insert_new(stall_df, ["silent_since"], Days([since.date()]))

    def _decide(self, df: DataFrame, progress: _FeedProgress) -> None:
        verdict = F.col("verdict")
        with Scratch(self.spark) as scratch:
            candidates, partitions = run_concurrently(
                self.spark,
                lambda: scratch.keep(
                    self._judged(df, progress.hes_now, progress.mdm_now).filter(
                        verdict != "in_time"
                    )
                ),
                lambda: self.decided.parts_in(df),
            )
            candidates = scratch.keep(self._not_yet_decided(candidates))
            pending = candidates.filter(verdict == "open")
            run_concurrently(
                self.spark,
                lambda: self.undecided.save(pending, progress.judgements),
                lambda: self._alert(candidates.filter(verdict == "overdue"), scratch),
            )
            self.decided.remember(self._all_but(df, pending), partitions)

    def _judged(
        self,
        df: DataFrame,
        hes_watermark: datetime | None,
        mdm_watermark: datetime | None,
    ) -> DataFrame:
        """Return one row per reading with its earliest arrival times and a verdict based on the feed watermarks."""
        received = F.col("received_at")
        loaded = F.col("loaded_at")
        sla_micros = clock.duration_to_micros(self.within)
        # A reading not yet seen upstream can't be received earlier than the upstream watermark.
        on_time = (
            clock.elapsed_micros(
                F.coalesce(received, clock.timestamp_literal(hes_watermark)), loaded
            )
            <= sla_micros
        )
        overdue = (
            clock.elapsed_micros(
                received, F.coalesce(loaded, clock.timestamp_literal(mdm_watermark))
            )
            > sla_micros
        )
        return (
            aggregate_by_reading(
                df, received_at="min(received_at)", loaded_at="min(loaded_at)"
            )
            .withColumn("read_date", clock.micros_to_date("micros"))
            .withColumn(
                "verdict",
                F.when(on_time, "in_time").when(overdue, "overdue").otherwise("open"),
            )
        )

    def _not_yet_decided(self, readings: DataFrame) -> DataFrame:
        resolved_bitmaps = bitmaps.merge(
            self.decided.touched_by(readings, self.decided.parts_in(readings))
        )
        joined = readings.withColumn("anchor", bitmap_anchor("micros")).join(
            resolved_bitmaps, BITMAP_KEY, "left"
        )
        return joined.filter(~holds("hes_bits", "micros")).select(*readings.columns)

    @staticmethod
    def _all_but(df: DataFrame, pending: DataFrame) -> DataFrame:
        """Return bitmaps of the readings in ``df`` that are not in ``pending``."""
        all_bitmaps = bitmaps.encode_timestamps(df, "all_bits")
        pending_bitmaps = bitmaps.encode_timestamps(pending, "open_bits")
        return bitmaps.merge(all_bitmaps, pending_bitmaps).withColumn(
            "hes_bits", bitmap_difference("all_bits", "open_bits")
        )

    def _alert(self, overdue: DataFrame, scratch: Scratch) -> None:
        alerts = join_lookup(
            overdue, get_active_meters(self.registry, self.rules), ["mtr_number"]
        ).select(
            *METER_DAY_KEYS,
            clock.from_micros("micros").alias("meter_time"),
            F.col("received_at").alias("first_received_at"),
        )
        self.alerts.insert_new(scratch.keep(alerts), ["mtr_number", "meter_time"])

    def read(self) -> DataFrame:
        return self.alerts.read().drop("read_date")


class MeterSilenceJob(StreamJob):
    """Opens an alert when an active meter has delivered nothing for too long, and closes it when delivery resumes.

    Time advances with the feed's arrival timestamps, so a gap is detected through other meters' rows. The state
    is one row per meter: its last contact, and whether it has an open alert.
    """

    feeds = (HES,)

    def __init__(
        self,
        folder: Folder,
        registry: DataFrame,
        rules: Rules,
        longer_than: timedelta = timedelta(hours=18),
    ) -> None:
        super().__init__(folder)
        self.registry = registry
        self.rules = rules
        self.limit = longer_than
        gap_schema = (
            "mtr_number string, silent_from timestamp_ntz, resumed_at timestamp_ntz"
        )
        self.pauses = BatchStateTable(
            folder / "pauses", f"{gap_schema}, too_long boolean, is_news boolean"
        )
        self.alerts = DatePartitionedTable(
            folder / "alerts", f"{gap_schema}, silent_on date", "silent_on"
        )

    def prepare(self, hes: DataFrame) -> DataFrame:
        # Unsuccessful rows don't count as contact, but they still advance the watermark.
        successful_meter = F.when(is_successful(self.rules), F.col("meter_number"))
        return hes.select(successful_meter.alias("mtr_number"), "received_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Each period is as long as the limit, so no longer gap fits inside it and its first and last contact suffice.
        period = clock.floor_div(
            clock.to_micros("received_at"), clock.duration_to_micros(self.limit)
        )
        contacts = batch.groupBy("mtr_number", period.alias("period")).agg(
            F.min("received_at").alias("first_contact"),
            F.max("received_at").alias("silent_from"),
        )
        with Scratch(self.spark) as scratch:
            gaps = self._pauses(self.pauses.before(batch_id), scratch.keep(contacts))
            alert_updates = self.pauses.save(gaps, batch_id).filter("is_news")
        self.alerts.upsert(
            alert_updates.withColumn("silent_on", F.col("silent_from").cast("date")),
            ["mtr_number", "silent_from"],
        )

    def _pauses(self, previous_gaps: DataFrame, contacts: DataFrame) -> DataFrame:
        """Return each meter's open gap, plus the gaps closed by ``contacts`` that exceeded the limit."""
        watermark = clock.timestamp_literal(
            contacts.agg(F.max("silent_from")).first()[0]
        )
        is_closed = F.col("resumed_at").isNotNull()
        open_gaps = previous_gaps.filter(~is_closed).selectExpr(
            "mtr_number", "silent_from", "too_long AS alerted"
        )
        meter_window = Window.partitionBy("mtr_number").orderBy(
            F.asc_nulls_first("period")
        )
        return (
            union_all(
                open_gaps, filter_active_meters(contacts, self.registry, self.rules)
            )
            .withColumn("resumed_at", F.lead("first_contact").over(meter_window))
            .withColumn(
                "too_long",
                F.coalesce("resumed_at", watermark) - F.col("silent_from")
                > F.lit(self.limit),
            )
            .withColumn(
                "is_news",
                F.col("too_long") & (is_closed | ~F.col("alerted").eqNullSafe(True)),
            )
            .filter(F.col("too_long") | ~is_closed)
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("silent_on")


class FailureRateJob(StreamJob):
    """Computes each vendor's upstream failure rate over sliding windows of arrival time.

    Each batch writes partial counts for the windows it touches, and these are summed on read. There is
    no state to expire, so a row is counted no matter how far out of order it arrives.
    """

    feeds = (HES,)
    _WINDOW = ["hes_vendor_id", "window_start"]

    def __init__(
        self,
        folder: Folder,
        registry: DataFrame,
        rules: Rules,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ) -> None:
        if length % slide:
            raise ValueError(
                f"a window of {length} is not a whole number of slides of {slide}"
            )
        super().__init__(folder)
        self.registry, self.rules = registry, rules
        self.length = clock.duration_to_micros(length)
        self.slide = clock.duration_to_micros(slide)
        self.windows = DatePartitionedTable(
            folder / "failure_counts",
            "batch_id bigint, hes_vendor_id bigint, window_start timestamp_ntz, row_count bigint,"
            " failed_rows bigint, window_date date",
            "window_date",
        )

    def prepare(self, hes: DataFrame) -> DataFrame:
        return hes.select(
            F.col("meter_number").alias("mtr_number"),
            clock.floor_to(clock.to_micros("received_at"), self.slide).alias(
                "last_start"
            ),
            is_failed(self.rules).alias("failed"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        window_starts = F.sequence(
            F.col("last_start") - self.length + self.slide,
            "last_start",
            F.lit(self.slide),
        )
        window_counts = (
            batch.groupBy("mtr_number", "last_start")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("failed").alias("failed_rows"),
            )
            .join(get_meter_vendors(self.registry, self.rules), "mtr_number")
            .withColumn("start", F.explode(window_starts))
            .withColumn("window_start", clock.from_micros("start"))
            .transform(self._per_window)
            .withColumns(
                {
                    "batch_id": F.lit(batch_id),
                    "window_date": clock.timestamp_to_date("window_start"),
                }
            )
        )
        with Scratch(self.spark) as scratch:
            self.windows.upsert(
                scratch.keep(window_counts), ["batch_id", *self._WINDOW]
            )

    def _per_window(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._WINDOW).agg(
            *(F.sum(name).alias(name) for name in ("row_count", "failed_rows"))
        )

    def read(self) -> DataFrame:
        failure_rate = F.col("failed_rows") / F.col("row_count")
        return self._per_window(self.windows.read()).withColumn(
            "failure_share", failure_rate
        )
