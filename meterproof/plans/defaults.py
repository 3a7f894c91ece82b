"""Default date ranges and output location for plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterproof.days import Days
from meterproof.folders import Folder, new_checkpoint_folder

DEFAULT_RUN_DAYS = Days.between("20260517", "20260524")
DEFAULT_MONTH = Days.between("20260501", "20260531")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    return (
        Folder(spark, out_dir) if out_dir else new_checkpoint_folder(spark, "results")
    )
