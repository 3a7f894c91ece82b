"""Read source tables from Parquet directories or the session catalog."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.frames import run_concurrently
from meterproof.functions.clock import timestamp_literal
from meterproof.functions.day_keys import day_key_on_or_after
from meterproof.sources.schemas import HES, MDM, REGISTRY, TableSchema, SchemaError

_CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, layout: TableSchema) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet`` (a file or a directory) and validate its schema.

    Pass ``catalog:<schema>`` as ``data_dir`` to read from a schema in the session catalog, in any table format.
    """
    try:
        if data_dir.startswith(_CATALOG_PREFIX):
            df = spark.table(f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{layout.name}")
        else:
            df = spark.read.parquet(f"{data_dir}/{layout.name}.parquet")
    except AnalysisException as error:
        raise SchemaError(f"{layout.name}: {error}") from error
    return layout.conform(df)


@dataclass
class Sources:
    """The three tables that validation reads. Their columns and types are checked on construction."""

    registry: DataFrame
    hes: DataFrame
    mdm: DataFrame

    def __post_init__(self) -> None:
        self.registry = REGISTRY.conform(self.registry)
        self.hes = HES.conform(self.hes)
        self.mdm = MDM.conform(self.mdm)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read the tables by their default names using ``read_table``."""
        read_tasks = (
            partial(read_table, spark, data_dir, table_schema)
            for table_schema in (REGISTRY, HES, MDM)
        )
        return cls(*run_concurrently(spark, *read_tasks))

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        registry: str = REGISTRY.name,
        hes: str = HES.name,
        mdm: str = MDM.name,
    ) -> Sources:
        """Read the named tables or views from the session catalog."""
        return cls(spark.table(registry), spark.table(hes), spark.table(mdm))

    @property
    def spark(self) -> SparkSession:
        return self.registry.sparkSession

    def dated_from(self, start_date: date) -> Sources:
        """Return the sources filtered to readings dated on or after ``start_date``."""
        mdm_filter = day_key_on_or_after(
            "lp_date", self.mdm.schema["lp_date"].dataType, start_date
        )
        return Sources(
            self.registry,
            self.hes.filter(F.col("meter_time") >= timestamp_literal(start_date)),
            self.mdm.filter(mdm_filter),
        )

    def arrived(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Sources:
        """Return the sources filtered to readings with an arrival time in ``[since, before)``."""

        def filter_by_arrival(df: DataFrame, table_schema: TableSchema) -> DataFrame:
            if since is not None:
                df = df.filter(F.col(table_schema.arrival) >= timestamp_literal(since))
            if before is not None:
                df = df.filter(F.col(table_schema.arrival) < timestamp_literal(before))
            return df

        return replace(
            self,
            hes=filter_by_arrival(self.hes, HES),
            mdm=filter_by_arrival(self.mdm, MDM),
        )
