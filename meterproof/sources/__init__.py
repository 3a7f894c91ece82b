"""Read source tables from Parquet folders, a catalog or a SQL database."""
