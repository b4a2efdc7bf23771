"""Profiling and ingestion for a landing directory of CSV files with varying schemas and data quality.

All files are processed together as one DataFrame of ``(file_name, record_no, record_text)``, as returned by
``starmart.sources.records.read_records``. This keeps query plan size independent of the number of files and lets
multiple tasks process a single file.
"""
