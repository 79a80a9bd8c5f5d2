"""Readers: landed Parquet tables, raw on-time lines and their typed parse."""
