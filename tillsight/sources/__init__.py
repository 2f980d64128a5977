"""Readers for the shop's exports: Parquet tables, CSV files and workbooks."""
