"""A ledger of when each meter-day was flagged by a morning check, and whether late data cleared it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import METER_DAY_KEYS, create_small_df, union_all
from meterproof.operators import hindsight
from meterproof.operators.skew import join_lookup
from meterproof.rules import Rules
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.tables import Sources

# Each check adds two columns to a pass over the sources, and very wide rows disable whole-stage codegen.
_CHECKS_PER_PASS = 31


class ExceptionLedger:
    """Stores every meter-day that was ever flagged, with the dates of the checks that flagged it."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.entries = DatePartitionedTable(
            folder / "ledger",
            "read_date date, mtr_number string, flagged_on array<date>",
        )
        self.checked = ParquetTable(
            folder / "ledger_checks", "read_date date, check_date date"
        )

    def record(
        self, sources: Sources, days: Days, check_dates: Days, rules: Rules
    ) -> None:
        """Merge the morning check results for ``days`` into the ledger. Idempotent and order-independent."""
        batches = check_dates.chunks(_CHECKS_PER_PASS)
        flagged = union_all(
            *(
                hindsight.find_flagged_by_checks(sources, days, batch, rules)
                for batch in batches
            )
        )
        flagged_dates = F.array_sort(
            F.array_distinct(F.flatten(F.collect_list("flagged_on")))
        )
        with Scratch(self.spark) as scratch:
            self.entries.merge(
                scratch.keep(flagged),
                lambda df: df.groupBy(*METER_DAY_KEYS).agg(
                    flagged_dates.alias("flagged_on")
                ),
            )
        checked_days = create_small_df(
            self.spark, [(day, check_dates.last) for day in days], self.checked.schema
        )
        self.checked.append(checked_days.subtract(self.checked.read()))

    def read(self) -> DataFrame:
        """Return one row per entry. ``still_open`` is true if the latest check of its day flagged it."""
        latest_checks = (
            self.checked.read()
            .groupBy("read_date")
            .agg(F.max("check_date").alias("latest_check"))
        )
        return join_lookup(self.entries.read(), latest_checks, ["read_date"]).select(
            *METER_DAY_KEYS,
            F.array_min("flagged_on").alias("first_flagged_on"),
            F.array_max("flagged_on").alias("last_flagged_on"),
            F.size("flagged_on").cast("long").alias("times_flagged"),
            (F.array_max("flagged_on") >= F.col("latest_check")).alias("still_open"),
        )
