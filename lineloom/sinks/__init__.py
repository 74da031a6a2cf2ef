"""Writers for atomically updated Parquet tables and catalog service batches."""
