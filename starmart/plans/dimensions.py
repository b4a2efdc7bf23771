"""The five dimensions, built from staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_text, title_text, upper_text
from starmart.operators.columns import require_columns
from starmart.operators.dimensions import Dimension, build_date_dimension
from starmart.operators.ordering import number_rows
from starmart.plans.tables import ORDER_TIME_COLUMNS, SHIPPING_LIMIT

UNKNOWN_LABEL = "Unknown"


def label_text(name: str) -> Column:
    """Format a category or payment type as a title-case dimension label, replacing null with ``Unknown``."""
    return F.coalesce(title_text(name), F.lit(UNKNOWN_LABEL))


def get_address_cleaners(entity: str) -> dict:
    """Map each of an entity's three address columns to its normalization function."""
    return {
        f"{entity}_zip_code_prefix": strip_text,
        f"{entity}_city": title_text,
        f"{entity}_state": upper_text,
    }


CUSTOMER = Dimension(
    "customer_key",
    "customer_id",
    {
        "customer_unique_id": strip_text,
        **get_address_cleaners("customer"),
        "country": title_text,
    },
)
MERCHANT = Dimension(
    "merchant_key",
    "merchant_id",
    {**get_address_cleaners("merchant"), "country": title_text},
)
PRODUCT = Dimension("product_key", "product_id", {"product_category_name": label_text})


def build_payment_label_lookup(payments: DataFrame) -> DataFrame:
    """Map each distinct ``payment_type`` to its normalized ``label``, to avoid normalizing every payment row."""
    payment_types = (
        require_columns(payments, ["payment_type"]).select("payment_type").distinct()
    )
    return payment_types.withColumn("label", label_text("payment_type"))


def build_payment_type_dimension(transactions: DataFrame) -> DataFrame:
    """Build the dimension of distinct normalized payment types, assigning surrogate keys in sorted order."""
    labels = (
        build_payment_label_lookup(transactions)
        .select(F.col("label").alias("payment_type"))
        .distinct()
    )
    return number_rows(labels, "payment_type_key")


def build_transaction_date_dimension(transactions: DataFrame) -> DataFrame:
    """Build the date dimension from every date that appears in any of the six timestamp columns."""
    return build_date_dimension(transactions, [*ORDER_TIME_COLUMNS, SHIPPING_LIMIT])
