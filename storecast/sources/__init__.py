"""I/O for Parquet tables, CSV files, incrementally updated tables and small JSON documents."""
