from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterproof.days import ONE_DAY, Days
from meterproof.folders import Scratch, new_checkpoint_folder
from meterproof.operators import counts
from meterproof.rules import DEFAULT_RULES
from meterproof.sources.schemas import HES, MDM, REGISTRY, SchemaError
from meterproof.sources.tables import Sources
from tests.support import (
    make_timestamp,
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
    make_interval_times,
)

DAY = date(2026, 5, 17)
EXPECTED_COUNTS = [(DAY, "A", 48, 47, True)]


@pytest.fixture
def given(spark) -> Sources:
    return sources(
        spark,
        [meter("A")],
        make_hes_rows("A", make_interval_times(DAY, 48, 30)),
        make_mdm_rows("A", DAY, make_interval_times(DAY, 47, 30)),
    )


def test_schema_error_lists_all_violations(given):
    invalid_df = given.hes.drop("status").withColumn("meter_time", F.lit(3.5))
    with pytest.raises(
        SchemaError, match="hes_readings: status is missing; meter_time is double"
    ):
        Sources(given.registry, invalid_df, given.mdm)


def test_validation_needs_only_required_columns(given):
    minimal_sources = Sources(
        given.registry.select(REGISTRY.required),
        given.hes.select(HES.required),
        given.mdm.select(MDM.required),
    )
    assert (
        collect_sorted_rows(
            counts.compute_meter_day_counts(minimal_sources, DEFAULT_RULES)
        )
        == EXPECTED_COUNTS
    )


def test_timezone_aware_timestamps_use_session_timezone(given):
    tz_aware_df = given.hes.withColumn(
        "meter_time", F.col("meter_time").cast("timestamp")
    )
    assert (
        collect_sorted_rows(
            counts.compute_meter_day_counts(
                replace(given, hes=tz_aware_df), DEFAULT_RULES
            )
        )
        == EXPECTED_COUNTS
    )


def test_loads_sources_from_catalog(spark, given):
    for name in ("registry", "hes", "mdm"):
        getattr(given, name).createOrReplaceTempView(f"given_{name}")
    catalog_sources = Sources.from_catalog(
        spark, "given_registry", "given_hes", "given_mdm"
    )
    assert (
        collect_sorted_rows(
            counts.compute_meter_day_counts(catalog_sources, DEFAULT_RULES)
        )
        == EXPECTED_COUNTS
    )


def test_from_folder_accepts_catalog_schema(spark, given):
    for table_spec, df in [
        (REGISTRY, given.registry),
        (HES, given.hes),
        (MDM, given.mdm),
    ]:
        df.createOrReplaceGlobalTempView(table_spec.name)
    catalog_sources = Sources.from_folder(spark, "catalog:global_temp")
    assert (
        collect_sorted_rows(
            counts.compute_meter_day_counts(catalog_sources, DEFAULT_RULES)
        )
        == EXPECTED_COUNTS
    )


def test_arrival_bounds_are_half_open(given):
    assert (
        given.arrived(
            since=make_timestamp(DAY, 1), before=make_timestamp(DAY, 3)
        ).hes.count()
        == 4
    )
    assert given.arrived(before=make_timestamp(DAY, 26)).mdm.count() == 0
    assert given.arrived(since=make_timestamp(DAY, 26)).mdm.count() == 47


def test_date_filter_prunes_source_partitions(spark, given, tmp_path):
    dated_df = given.hes.withColumn("read_date", F.lit(DAY))
    dated_df.write.partitionBy("read_date").parquet(str(tmp_path / "hes"))
    next_day_partition = tmp_path / "hes" / f"read_date={DAY + ONE_DAY}"
    next_day_partition.mkdir()
    # Deliberately invalid file: the read fails unless this partition is pruned.
    (next_day_partition / "part-0.parquet").write_text("not a Parquet file")
    hes_df = spark.read.schema(f"{HES.schema}, read_date date").parquet(
        str(tmp_path / "hes")
    )
    counts_df = counts.compute_hes_daily_counts(
        given.registry, hes_df, DEFAULT_RULES, Days([DAY])
    )
    assert collect_sorted_rows(counts_df) == [(DAY, "A", 48)]


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = new_checkpoint_folder(spark, "any").path.rsplit("/", 1)[0]
    assert checkpoint_dir == (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with Scratch(spark) as scratch:
        assert scratch.folder.path.startswith(checkpoint_dir)
        assert scratch.keep(spark.range(3)).count() == 3
    assert not scratch.folder.exists()
