"""Writers: Parquet datasets, partitioned day stores, JSON and CSV reports, catalog tables."""
