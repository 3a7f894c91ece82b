"""Export the readings to resend as per-vendor CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Folder

_PARTITION_COLUMNS = ["hes_vendor_id", "read_date"]
_COLUMNS = {
    "mtr_number": "string",
    "meter_time": "timestamp_ntz",
    "read_date": "date",
    "hes_vendor_id": "bigint",
    "first_received_at": "timestamp_ntz",
}

# Quote all fields and disable trimming to preserve leading zeros and whitespace in meter numbers.
_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ResendExport:
    """A CSV export in the ``resend_list`` folder, partitioned by vendor and day."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder / "resend_list"

    def replace(self, readings: DataFrame) -> None:
        """Overwrite the entire export with ``readings``."""
        writer = (
            readings.select(*_COLUMNS)
            .hint("rebalance", *_PARTITION_COLUMNS)
            .write.partitionBy(*_PARTITION_COLUMNS)
        )
        writer.options(partitionOverwriteMode="static", **_CSV_OPTIONS).mode(
            "overwrite"
        ).csv(self.folder.path)

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COLUMNS.items()
        )
        df = (
            self.folder.spark.read.schema(schema)
            .options(**_CSV_OPTIONS)
            .csv(self.folder.path)
        )
        # The CSV reader parses empty strings as null. Restore them, since exported meter numbers are never null.
        return df.withColumn("mtr_number", F.coalesce("mtr_number", F.lit(""))).select(
            *_COLUMNS
        )
