"""Queries for trying the library on a folder of Parquet extracts without modifying a real warehouse."""
