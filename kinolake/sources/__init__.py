"""Storage layer: input formats, Parquet tables and scratch space."""
