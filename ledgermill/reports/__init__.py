"""Read-only reports.

Each report takes a SparkSession and a data source path (a warehouse or a directory of Parquet extracts)
and returns a DataFrame. Amounts, rates and their products are rounded half-up to 8 decimal places.
"""
