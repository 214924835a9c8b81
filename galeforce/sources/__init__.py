"""Inputs and outputs: Parquet input tables, landing CSV files, catalog tables."""
