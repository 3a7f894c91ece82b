"""Read deliveries from a folder of plain CSV files instead of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def read_deliveries(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read the files in ``folder`` into the ``hes_files`` schema, one row per file.

    Pass ``spark.read`` for batch or ``spark.readStream`` for streaming. Files must be fully written when
    they appear. ``received_at`` is the file modification time, and ``file_id`` is a hash of the path and
    contents, so a file name reused with different contents counts as a new delivery.
    """
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path", "value").alias("file_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("body"),
    )
