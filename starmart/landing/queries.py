"""Queries over landing files, read from ``landing_records.parquet`` if it exists or else directly from the directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.landing import files, profile, scan
from starmart.plans import tables
from starmart.plans.staging import REQUIRED_COLUMNS
from starmart.sources.folders import create_scratch_store
from starmart.sources.locations import Location
from starmart.sources.records import RECORDS, extract_file_headers, read_records

# Maps each file name prefix to its source table.
FILE_SOURCES = {
    "customers": tables.RAW_CUSTOMERS,
    "sellers": tables.RAW_SELLERS,
    "products": tables.RAW_PRODUCTS,
    "orders": tables.RAW_ORDERS,
    "items": tables.RAW_ITEMS,
    "payments": tables.RAW_PAYMENTS,
}


def profile_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and null counts for each CSV file. Empty and unreadable files are reported and skipped."""
    return profile.profile_files(
        _load_csv_records(spark, data_dir), create_scratch_store(spark, "reports")
    )


def profile_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and null count for each column of each readable file."""
    return profile.profile_file_columns(_load_csv_records(spark, data_dir))


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five data records of each readable file."""
    return profile.preview_files(_load_csv_records(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its warehouse column name, flagging name collisions within a file."""
    return files.normalize_headers(
        extract_file_headers(_load_csv_records(spark, data_dir)),
        tables.MERCHANT_RENAMES,
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and extra columns of each file from a known source, relative to those required for cleaning."""
    required_by_source = {
        name: REQUIRED_COLUMNS[source.name] for name, source in FILE_SOURCES.items()
    }
    return files.check_headers(
        extract_file_headers(_load_csv_records(spark, data_dir)),
        required_by_source,
        tables.MERCHANT_RENAMES,
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all item files into one typed DataFrame, quarantining invalid records."""
    quarantine = create_scratch_store(spark, "quarantine")
    return scan.scan_files(
        _load_csv_records(spark, data_dir, "items_"),
        tables.RAW_ITEMS.columns,
        quarantine,
    )


def rejected_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that ``csv_scan`` quarantines, with rejection reasons, to send back to the data provider."""
    quarantine = create_scratch_store(spark, "quarantine")
    scan.scan_files(
        _load_csv_records(spark, data_dir, "items_"),
        tables.RAW_ITEMS.columns,
        quarantine,
    )
    return quarantine.read(scan.REJECTED)


def keep_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer files, keeping each customer's first record and its position across the files."""
    key, *attributes = tables.RAW_CUSTOMERS.columns
    return scan.first_record_per_key(
        _load_csv_records(spark, data_dir, "customers_"), key, attributes
    )


def _load_csv_records(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    location = Location(spark, f"{data_dir}/{RECORDS.name}.parquet")
    return files.filter_csv_files(
        (
            spark.read.parquet(location.path)
            if location.exists()
            else read_records(spark, data_dir)
        ),
        prefix,
    )
