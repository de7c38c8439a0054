"""Storage layer: published Parquet tables and the shared scratch folder."""
