"""Batch jobs that ingest source data, write the warehouse layers and keep them up to date."""
