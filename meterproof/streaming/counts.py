"""Incrementally maintained daily counts and exception list. Late readings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Folder
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.jobs.incremental import ReadingBitmapStore
from meterproof.operators import bitmaps
from meterproof.rules import Rules
from meterproof.sinks.buckets import BucketedTable
from meterproof.sources.schemas import HES, MDM
from meterproof.streaming.base import StreamJob


class HesDailyCountsJob(StreamJob):
    """Upserts the upstream count of every active meter-day that has new readings in a batch."""

    feeds = (HES,)

    def __init__(self, folder: Folder, registry: DataFrame, rules: Rules) -> None:
        super().__init__(folder)
        self.registry, self.rules = registry, rules
        self.seen = ReadingBitmapStore(folder)
        self.counts = BucketedTable(
            folder, "hes_counts", "read_date date, mtr_number string, hes_cnt bigint"
        )

    def prepare(self, hes: DataFrame) -> DataFrame:
        return bitmaps.encode_hes_rows(hes, self.rules)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.seen.taking_in(
            bitmaps.merge(batch), self.registry, self.rules
        ) as changes:
            self.counts.upsert(changes, METER_DAY_KEYS)

    def read(self) -> DataFrame:
        return self.counts.read()


class ExceptionListJob(StreamJob):
    """Maintains the table of flagged meter-days, deleting those that late readings complete.

    Either feed may run ahead of the other.
    """

    feeds = (HES, MDM)

    def __init__(self, folder: Folder, registry: DataFrame, rules: Rules) -> None:
        super().__init__(folder)
        self.registry, self.rules = registry, rules
        self.seen = ReadingBitmapStore(folder)
        self.exceptions = BucketedTable(
            folder,
            "exceptions",
            "read_date date, mtr_number string, hes_cnt bigint, blp_cnt bigint",
        )

    def prepare(self, hes: DataFrame, mdm: DataFrame) -> DataFrame:
        return union_all(
            bitmaps.encode_hes_rows(hes, self.rules), bitmaps.encode_mdm_rows(mdm)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_bitmaps = bitmaps.with_booking_date(bitmaps.merge(batch))
        with self.seen.taking_in(batch_bitmaps, self.registry, self.rules) as changes:
            exception_updates = changes.filter(F.col("flagged") | F.col("was_flagged"))
            self.exceptions.upsert(exception_updates, METER_DAY_KEYS, keep="flagged")

    def read(self) -> DataFrame:
        return self.exceptions.read()
