"""Reading the sales star from Parquet files or from the Spark catalog."""

from cadenza.sources.star import Star, read_table, read_catalog_table

__all__ = ["Star", "read_table", "read_catalog_table"]
