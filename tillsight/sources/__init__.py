"""Reading the input tables and storing results: Parquet, CSV, catalog tables and JDBC."""
