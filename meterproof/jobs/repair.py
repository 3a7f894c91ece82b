"""Backfill flagged meter-days in a copy of the downstream table from the upstream readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import METER_DAY_KEYS
from meterproof.functions import clock
from meterproof.functions.bits import bitmap_anchor, holds, bitmap_difference
from meterproof.functions.day_keys import format_day_key
from meterproof.functions.predicates import is_incomplete
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.operators.blocks import aggregate_by_block, explode_blocks
from meterproof.operators.readings import LATEST_ENERGY, version
from meterproof.operators.skew import splittable_join
from meterproof.rules import Rules
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.schemas import MDM


class RepairStore:
    """Stores downstream rows partitioned by booking date. Repairs are append-only and have ``is_repair`` set."""

    def __init__(self, folder: Folder) -> None:
        schema = f"{MDM.schema}, is_repair boolean, read_date date"
        self.rows = DatePartitionedTable(
            folder / "repaired_intervals",
            schema,
            split_by=["mtr_number", "lp_time", "loaded_at"],
        )
        self.last_report = ParquetTable(
            folder / "repair_report",
            "read_date date, mtr_number string, blp_cnt_before bigint, inserted bigint, blp_cnt_after bigint,"
            " still_flagged boolean",
        )

    def copy_from(self, mdm: DataFrame) -> None:
        """Overwrite the stored rows with ``mdm``. Rows with a malformed day key go to the null date partition."""
        originals = mdm.withColumns(
            {"is_repair": F.lit(False), "read_date": feeds.parse_booking_date(mdm)}
        )
        self.rows.overwrite(feeds.with_string_date_keys(originals))

    def repair(
        self, registry: DataFrame, hes: DataFrame, days: Days, rules: Rules
    ) -> DataFrame:
        """Insert the upstream readings missing from flagged meter-days, then revalidate those days.

        Each inserted row has the reading's latest upstream energy value and the repair timestamp.

        Returns:
            ``last_report``: one row for each meter-day that was flagged before the repair.
        """
        with Scratch(hes.sparkSession) as scratch:
            hes_bitmaps = bitmaps.encode_hes_rows(hes, rules, days)
            merged = scratch.keep(
                bitmaps.merge(
                    hes_bitmaps, bitmaps.build_mdm_bitmaps(self.rows.read(days), days)
                )
            )
            flagged = counts.aggregate_by_meter_day(merged, rules).filter("flagged")
            flagged = scratch.keep(
                counts.filter_active_meters(flagged, registry, rules)
            )

            missing = merged.select(
                *BITMAP_KEY,
                bitmap_difference("hes_bits", "mdm_bits").alias("lacking_bits"),
            )
            missing = scratch.keep(
                splittable_join(
                    missing.filter("lacking_bits != 0"),
                    flagged,
                    METER_DAY_KEYS,
                    "left_semi",
                )
            )
            self.rows.append(
                scratch.keep(
                    self._repairs(feeds.select_hes_successes(hes, rules, days), missing)
                )
            )

            inserted_counts = missing.groupBy(*METER_DAY_KEYS).agg(
                F.sum(F.bit_count("lacking_bits")).alias("inserted")
            )
            counts_after = counts.compute_mdm_daily_counts(
                registry, self.rows.read(days), rules, days
            )
            self.last_report.overwrite(
                flagged.withColumnRenamed("blp_cnt", "blp_cnt_before")
                .join(
                    counts_after.withColumnRenamed("blp_cnt", "blp_cnt_after"),
                    METER_DAY_KEYS,
                )
                .join(inserted_counts, METER_DAY_KEYS, "left")
                .fillna(0, ["inserted"])
                .withColumn(
                    "still_flagged", is_incomplete(F.col("blp_cnt_after"), rules)
                )
            )
        return self.last_report.read()

    @staticmethod
    def _repairs(hes_successes: DataFrame, missing: DataFrame) -> DataFrame:
        """Build the downstream rows to insert from upstream rows whose timestamp is set in ``lacking_bits``."""
        blocks = aggregate_by_block(
            hes_successes.withColumn("version", version("received_at")),
            energy_wh=LATEST_ENERGY,
        )
        keyed_blocks = blocks.withColumn("bitmap", bitmap_anchor("anchor"))
        matched_blocks = splittable_join(
            keyed_blocks,
            missing.withColumnRenamed("anchor", "bitmap"),
            ["mtr_number", "bitmap"],
        )
        return (
            explode_blocks(matched_blocks)
            .filter(holds("lacking_bits", "micros"))
            .withColumns(
                {
                    "lp_time": clock.from_micros("micros"),
                    "lp_date": format_day_key("read_date"),
                    "loaded_at": F.localtimestamp(),
                    "is_repair": F.lit(True),
                }
            )
        )
