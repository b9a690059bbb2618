"""File I/O for CSV folders, Parquet extracts, the warehouse and its ETL log."""
