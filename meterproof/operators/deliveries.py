"""Parse the CSV files delivered by head-end systems and report on their data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.frames import union_all

# The schema of a delivered line. Lines are split on every comma, without quoting or trimming.
FIELDS = {
    "meter_number": "string",
    "meter_time": "timestamp_ntz",
    "energy_wh": "int",
    "status": "string",
    "status_message": "string",
}
HEADER = ",".join(FIELDS)

# The only accepted formats. A cast alone is too lenient, accepting values such as " 5" or "2026-5-1".
_TYPE_PATTERNS = {
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
    "int": r"\A-?[0-9]+\z",
}
_LINES_PER_CHUNK = 10_000


def _typed(raw_value: Column, data_type: str) -> Column:
    """Cast a raw field to ``data_type``, returning null if it is empty or malformed."""
    return (
        F.when(
            raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
        )
        if data_type in _TYPE_PATTERNS
        else raw_value
    )


def parse_deliveries(files: DataFrame, require_energy: bool = True) -> DataFrame:
    """Parse each file's ``body`` into one row per line, skipping headers and empty lines.

    A row has the file's other columns, ``line_no`` (1-based), ``raw_line``, a ``verdict`` and the typed
    ``FIELDS``, which are null unless the verdict is ``loaded``. The other verdicts are ``field_count``,
    ``no_meter``, ``bad_time`` and ``bad_energy``. If ``require_energy`` is false, a line with malformed
    energy is loaded with a null ``energy_wh``, since it still proves that the reading was taken.

    Malformed lines never fail the query. Parsing costs far more than shuffling text, so lines are first
    rebalanced in chunks to avoid skew from differences in file size or compression ratio.
    """
    file_cols = [name for name in files.columns if name != "body"]
    lines = (
        files.select(
            *file_cols, F.posexplode(F.split("body", r"\r?\n")).alias("at", "raw_line")
        )
        .filter(~F.col("raw_line").isin("", HEADER))
        .withColumn("chunk", F.expr(f"at div {_LINES_PER_CHUNK}"))
        .hint("rebalance", "file_id", "chunk")
        .withColumn("cells", F.split("raw_line", ","))
    )
    raw_fields = {
        name: F.nullif(F.get("cells", index), F.lit(""))
        for index, name in enumerate(FIELDS)
    }
    has_bad_energy = (
        F.lit(require_energy)
        & raw_fields["energy_wh"].isNotNull()
        & F.col("energy_wh").isNull()
    )
    verdict = (
        F.when(F.size("cells") != len(FIELDS), "field_count")
        .when(F.col("meter_number").isNull(), "no_meter")
        .when(F.col("meter_time").isNull(), "bad_time")
        .when(has_bad_energy, "bad_energy")
        .otherwise("loaded")
    )
    fields = (
        F.when(F.col("verdict") == "loaded", F.col(name)).alias(name) for name in FIELDS
    )
    # A generator blocks predicate pushdown. With a plain projection, Spark would push a later filter down
    # and re-parse the line for each of its terms.
    parsed = F.inline(F.array(F.struct("verdict", *fields)))
    return (
        lines.withColumns(
            {
                name: _typed(raw_fields[name], data_type)
                for name, data_type in FIELDS.items()
            }
        )
        .withColumn("verdict", verdict)
        .select(
            *file_cols,
            (F.col("at").cast("long") + 1).alias("line_no"),
            "raw_line",
            parsed,
        )
    )


def summarize_delivery_quality(files: DataFrame) -> DataFrame:
    """Count empty files, duplicate files and malformed lines per vendor and arrival date.

    A file is a duplicate if an earlier one, from any vendor, had the same content. This check shuffles only
    content hashes, after partially aggregating files with the same hash to the earliest.
    """
    group_cols = ["received_on", "hes_vendor_id"]
    dated_files = files.withColumn("received_on", F.col("received_at").cast("date"))
    digest = F.when(F.length("body") > 0, F.sha2("body", 256))
    has_content = F.col("digest").isNotNull()
    file_count = F.col("files")
    is_original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    file_stats = (
        dated_files.groupBy(*group_cols, digest.alias("digest"))
        .agg(
            F.count("*").alias("files"),
            F.min(F.struct("received_at", "file_id", "hes_vendor_id")).alias("first"),
        )
        .withColumn(
            "repeated_files",
            F.when(has_content, file_count - is_original.cast("long")).otherwise(0),
        )
        .withColumn("empty_files", F.when(has_content, 0).otherwise(file_count))
    )
    return (
        union_all(
            file_stats, parse_deliveries(dated_files).select(*group_cols, "verdict")
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("files", "empty_files", "repeated_files")
            ),
            F.count("verdict").alias("lines"),
            F.count_if(F.col("verdict") != "loaded").alias("unreadable_lines"),
        )
    )
