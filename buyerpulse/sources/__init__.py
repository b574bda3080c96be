"""Readers for Parquet tables, CSV exports, workbooks and landed feed responses."""
