"""Readers and writers for Parquet tables, CSV files, text file directories and versioned outputs."""
