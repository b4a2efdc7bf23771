"""Readers and writers for CSV files and for tables in directories, the Spark catalog or a relational database."""
