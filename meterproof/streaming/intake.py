"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Folder, Scratch
from meterproof.frames import create_small_df
from meterproof.functions import clock
from meterproof.jobs.incremental import ReadingBitmapStore
from meterproof.operators import bitmaps
from meterproof.operators.deliveries import parse_deliveries
from meterproof.rules import Rules
from meterproof.sinks.buckets import BucketedTable
from meterproof.sinks.parquet import ParquetTable
from meterproof.sources.csv_files import read_deliveries
from meterproof.sources.schemas import FILES, TableSchema
from meterproof.streaming.base import StreamJob

_MAX_APPENDS = 48


class FileIngestionJob(StreamJob):
    """Stores each successful reading exactly once, no matter how often or how late it is redelivered.

    Readings are deduplicated using bitmaps. Only a batch retried after a restart also checks the stored
    readings, to skip those written by its first attempt.
    """

    feeds = (FILES,)

    def __init__(self, folder: Folder, rules: Rules) -> None:
        super().__init__(folder)
        self.rules = rules
        self.seen = ReadingBitmapStore(folder)
        schema = "meter_number string, meter_time timestamp_ntz, first_received_at timestamp_ntz, read_date date"
        self.readings = BucketedTable(
            folder, "readings", schema, meter_column="meter_number"
        )
        self._last_begun = ParquetTable(folder / "last_begun", "batch_id bigint")

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.select(*FILES.required)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = parse_deliveries(batch, require_energy=False)
        key_columns = F.col("mtr_number").alias("meter_number"), clock.from_micros(
            "micros"
        ).alias("meter_time")
        with Scratch(self.spark) as scratch:
            batch_bitmaps = scratch.keep(
                bitmaps.build_hes_bitmaps(parsed_df, self.rules, by=["received_at"])
            )
            partitions = self.seen.parts_in(batch_bitmaps)
            stored_bitmaps = bitmaps.merge(
                self.seen.touched_by(batch_bitmaps, partitions).drop("mdm_bits")
            )
            new_readings = (
                bitmaps.find_new_timestamps(batch_bitmaps, stored_bitmaps)
                .groupBy("read_date", *key_columns)
                .agg(F.min("received_at").alias("first_received_at"))
            )
            if self._last_begun.read().filter(F.col("batch_id") == batch_id).isEmpty():
                self._last_begun.overwrite(
                    create_small_df(self.spark, [(batch_id,)], self._last_begun.schema)
                )
                self.readings.append(new_readings)
            else:
                self.readings.insert_new(
                    scratch.keep(new_readings), ["meter_number", "meter_time"]
                )
            self.seen.remember(
                bitmaps.merge(batch_bitmaps.drop("received_at")), partitions
            )
        self.readings.compact(partitions, lambda df: df, _MAX_APPENDS)

    def read(self) -> DataFrame:
        return self.readings.read().drop("read_date")


class CsvFileIngestionJob(FileIngestionJob):
    """A ``FileIngestionJob`` for a landing directory where head ends drop raw CSV files.

    Spark tracks files by path, so each delivery needs a unique file name. ``DeliveryStore`` has no such requirement.
    """

    def follow(self, feed: TableSchema, landing_dir: str) -> DataFrame:
        return read_deliveries(self.reader(), landing_dir)
