"""Readers and writers for Parquet inputs, raw CSV files, CSV outputs and versioned tables."""
