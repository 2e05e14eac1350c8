"""Ready-to-run jobs: each takes a SparkSession and the folder of Parquet tables and returns a DataFrame."""
