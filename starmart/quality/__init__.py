"""Data quality checks for data that is missing, inconsistent or dropped during the warehouse load."""
