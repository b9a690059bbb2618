"""Models trained on postings. Like the reports, each takes a SparkSession and a data source path."""
