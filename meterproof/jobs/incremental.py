"""Incrementally maintain exact daily counts using only newly arrived rows.

Distinct counts are not additive, so the readings seen so far are stored as bitmaps
(see ``meterproof.functions.bits``). Late-arriving rows are always accepted, and previously processed
source rows are never reread.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Folder, Scratch
from meterproof.frames import METER_DAY_KEYS, run_concurrently, create_small_df
from meterproof.functions.predicates import is_flagged
from meterproof.operators import bitmaps, counts
from meterproof.operators.skew import splittable_join
from meterproof.rules import Rules
from meterproof.sinks.buckets import BucketedTable, PartitionKeys
from meterproof.sinks.parquet import ParquetTable
from meterproof.sources.tables import Sources

log = logging.getLogger(__name__)


def get_changed_counts(
    existing_bitmaps: DataFrame, new_bitmaps: DataFrame, rules: Rules
) -> DataFrame:
    """Return the old and new counts of meter-days whose counts change after merging ``new_bitmaps``."""
    existing_bitmaps = existing_bitmaps.withColumns(
        {"old_hes_bits": F.col("hes_bits"), "old_mdm_bits": F.col("mdm_bits")}
    )
    return (
        bitmaps.merge(existing_bitmaps, new_bitmaps)
        .groupBy(*METER_DAY_KEYS)
        .agg(
            counts.count_hes_readings("old_hes_bits").alias("old_hes_cnt"),
            counts.count_mdm_intervals(rules, "old_mdm_bits").alias("old_blp_cnt"),
            counts.count_hes_readings().alias("hes_cnt"),
            counts.count_mdm_intervals(rules).alias("blp_cnt"),
        )
        .filter(
            "hes_cnt IS DISTINCT FROM old_hes_cnt OR blp_cnt IS DISTINCT FROM old_blp_cnt"
        )
        .withColumn("was_flagged", is_flagged(rules, "old_hes_cnt", "old_blp_cnt"))
        .withColumn("flagged", is_flagged(rules))
    )


class ReadingBitmapStore(BucketedTable):
    """Stores the bitmaps ingested so far. Duplicates are harmless because bitmaps are merged on read.

    A partition is compacted after ``most_appends`` appends, which keeps its read cost bounded.
    """

    def __init__(self, folder: Folder, most_appends: int = 12) -> None:
        schema = "read_date date, mtr_number string, anchor bigint, hes_bits bigint, mdm_bits bigint"
        super().__init__(folder, "seen_readings", schema)
        self.most_appends = most_appends

    def remember(self, new_bitmaps: DataFrame, partitions: PartitionKeys) -> None:
        """Append bitmaps that fall within ``partitions``. The input may contain bits for only one system."""
        if partitions:
            missing_columns = {
                name: F.lit(None)
                for name in self.columns
                if name not in new_bitmaps.columns
            }
            self.append(
                new_bitmaps.withColumns(missing_columns)
                if missing_columns
                else new_bitmaps
            )
            self.compact(partitions, bitmaps.merge, self.most_appends)

    def touched_by(
        self, new_bitmaps: DataFrame, partitions: PartitionKeys
    ) -> DataFrame:
        """Return the stored bitmaps in ``partitions`` for the meter-days in the materialized ``new_bitmaps``."""
        return splittable_join(
            self.read(partitions),
            new_bitmaps.select(*METER_DAY_KEYS).distinct(),
            METER_DAY_KEYS,
            "left_semi",
        )

    @contextmanager
    def taking_in(
        self, new_bitmaps: DataFrame, registry: DataFrame, rules: Rules
    ) -> Iterator[DataFrame]:
        """Yield the result of ``get_changed_counts`` for ``new_bitmaps``, filtered to active meters.

        The bitmaps are committed only when the block exits without an error, so a step that fails
        partway through receives the same changes on retry.
        """
        with Scratch(new_bitmaps.sparkSession) as scratch:
            new_bitmaps = scratch.keep(new_bitmaps)
            partitions = self.parts_in(new_bitmaps)
            changes = get_changed_counts(
                self.touched_by(new_bitmaps, partitions), new_bitmaps, rules
            )
            yield scratch.keep(counts.filter_active_meters(changes, registry, rules))
            self.remember(new_bitmaps, partitions)


class CountStore:
    """Stores daily counts, their arrival-time watermark, and their most recent changes."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.seen = ReadingBitmapStore(folder)
        self.counts = BucketedTable(
            folder,
            "daily_counts",
            "read_date date, mtr_number string, hes_cnt bigint, blp_cnt bigint, flagged boolean",
        )
        self.last_changes = ParquetTable(
            folder / "last_changes",
            "read_date date, mtr_number string, old_hes_cnt bigint, old_blp_cnt bigint, was_flagged boolean,"
            " hes_cnt bigint, blp_cnt bigint, flagged boolean",
        )
        self._coverage = ParquetTable(
            folder / "coverage", "arrived_before timestamp_ntz"
        )

    def covered_until(self) -> datetime | None:
        """Return the watermark. The counts include every row that arrived before it."""
        return self._coverage.read().agg(F.max("arrived_before")).first()[0]

    def refresh(
        self, sources: Sources, rules: Rules, until: datetime | None = None
    ) -> DataFrame:
        """Ingest the rows that arrived since the last refresh and return the meter-days they changed.

        Only those meter-days are upserted, and nothing is written if there are no new rows. If the sources
        are still being written, set ``until`` to a timestamp before which they are complete. Changes to the
        registry or the rules are not applied retroactively to meter-days that were already counted.
        """
        new_sources = sources.arrived(since=self.covered_until(), before=until)
        arrival_times = new_sources.hes.select("received_at").union(
            new_sources.mdm.select("loaded_at")
        )
        latest_arrival = arrival_times.agg(F.max("received_at")).first()[0]
        if latest_arrival is None:
            log.info("no new rows have arrived")
            return create_small_df(self.spark, [], self.last_changes.schema)
        with self.seen.taking_in(
            bitmaps.build_combined_bitmaps(new_sources, rules),
            new_sources.registry,
            rules,
        ) as changes:
            run_concurrently(
                self.spark,
                lambda: self.counts.upsert(changes, METER_DAY_KEYS),
                lambda: self.last_changes.overwrite(changes),
            )
        watermark = until or latest_arrival + timedelta(microseconds=1)
        self._coverage.append(
            create_small_df(self.spark, [(watermark,)], self._coverage.schema)
        )
        log.info("the counts now cover all rows that arrived before %s", watermark)
        return self.last_changes.read()
