"""Source table schemas and schema validation."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_COMPATIBLE_TYPES: dict[str, tuple[type, ...]] = {
    "string": (StringType,),
    "int": (IntegralType,),
    "bigint": (IntegralType,),
    "date": (DateType,),
    "timestamp_ntz": (TimestampNTZType, TimestampType),
}


class SchemaError(ValueError):
    """Raised when a source table is missing, lacks a required column or has an incompatible column type."""


@dataclass(frozen=True)
class TableSchema:
    """The expected schema of a source table.

    Attributes:
        name: The default table name.
        columns: The expected type of each column.
        optional: Columns that validation does not require; some reports and loaders need them.
        also: Additional accepted types for each column.
        arrival: The column that holds each row's ingestion timestamp.
    """

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    also: dict[str, tuple[type, ...]] = field(default_factory=dict)
    arrival: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of ``df`` and cast zoned timestamps to ``timestamp_ntz`` in the session time zone."""
        actual_types = {column.name: column.dataType for column in df.schema}
        present_columns = [name for name in self.columns if name in actual_types]
        errors = [
            f"{name} is missing" for name in self.required if name not in actual_types
        ]
        errors += [
            f"{name} is {actual_types[name].simpleString()}, not {self.columns[name]}"
            for name in present_columns
            if not isinstance(
                actual_types[name],
                _COMPATIBLE_TYPES[self.columns[name]] + self.also.get(name, ()),
            )
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        tz_aware_columns = [
            name
            for name in present_columns
            if isinstance(actual_types[name], TimestampType)
        ]
        if not tz_aware_columns:
            return df
        return df.withColumns(
            {name: F.col(name).cast("timestamp_ntz") for name in tz_aware_columns}
        )


REGISTRY = TableSchema(
    "meter_master",
    {
        "mtr_number": "string",
        "record_status": "int",
        "mtr_installed_date": "date",
        "mtr_entry_type": "string",
        "hes_vendor_id": "bigint",
        "interval_minutes": "int",
        "replaces_mtr_number": "string",
    },
    optional=("hes_vendor_id", "interval_minutes", "replaces_mtr_number"),
    also={
        "mtr_number": (IntegralType,),
        "record_status": (NumericType,),
        "mtr_installed_date": (AtomicType,),
        "replaces_mtr_number": (IntegralType,),
    },
)

HES = TableSchema(
    "hes_readings",
    {
        "meter_number": "string",
        "meter_time": "timestamp_ntz",
        "status": "string",
        "status_message": "string",
        "energy_wh": "int",
        "received_at": "timestamp_ntz",
    },
    optional=("energy_wh", "received_at"),
    also={"meter_number": (IntegralType,)},
    arrival="received_at",
)

MDM = TableSchema(
    "mdm_readings",
    {
        "mtr_number": "string",
        "lp_date": "string",
        "lp_time": "timestamp_ntz",
        "energy_wh": "int",
        "loaded_at": "timestamp_ntz",
    },
    optional=("energy_wh", "loaded_at"),
    also={
        "mtr_number": (IntegralType,),
        "lp_date": (IntegralType, DateType),
        "lp_time": (AtomicType,),
    },
    arrival="loaded_at",
)

FILES = TableSchema(
    "hes_files",
    {
        "file_id": "bigint",
        "received_at": "timestamp_ntz",
        "hes_vendor_id": "bigint",
        "body": "string",
    },
    optional=("hes_vendor_id",),
    arrival="received_at",
)

CHANGES = TableSchema(
    "meter_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "mtr_number": "string",
        "record_status": "int",
        "mtr_installed_date": "date",
        "mtr_entry_type": "string",
    },
)

REGISTERS = TableSchema(
    "register_readings",
    {
        "read_id": "bigint",
        "mtr_number": "string",
        "read_time": "timestamp_ntz",
        "register_wh": "bigint",
        "received_at": "timestamp_ntz",
    },
    optional=("read_id",),
)

VENDORS = TableSchema(
    "hes_vendors", {"hes_vendor_id": "bigint", "vendor_name": "string"}
)

REQUESTS = TableSchema(
    "run_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "start_date": "string",
        "end_date": "string",
    },
)
