"""Output sinks: Parquet tables, day-of-month slots, SQL databases and CSV exports."""
