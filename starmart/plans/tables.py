"""Table definitions for the warehouse: sources, staging and the star schema."""

from dataclasses import replace

from starmart.functions.money import MONEY_TYPE
from starmart.functions.times import TIMESTAMP
from starmart.operators.columns import LOAD_TIME
from starmart.schema import TableSpec

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
ORDER_TIME_COLUMNS = (PURCHASED, APPROVED, SHIPPED, DELIVERED, ESTIMATED_DELIVERY)
SHIPPING_LIMIT = "shipping_limit_date"

# Maps each date key in the order fact to its source timestamp column.
ORDER_DATE_KEYS = {
    "purchase_date_key": PURCHASED,
    "approved_date_key": APPROVED,
    "delivered_carrier_date_key": SHIPPED,
    "delivered_customer_date_key": DELIVERED,
    "estimated_delivery_date_key": ESTIMATED_DELIVERY,
}

# The sources use "seller" where the warehouse uses "merchant".
MERCHANT_RENAMES = {
    f"seller_{suffix}": f"merchant_{suffix}"
    for suffix in ("id", "zip_code_prefix", "city", "state")
}


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _address_columns(entity: str) -> dict[str, str]:
    return _string_columns(
        f"{entity}_zip_code_prefix", f"{entity}_city", f"{entity}_state"
    )


# Source tables. These have no constraints: any column may be null, and any row or ID may be duplicated.

RAW_CUSTOMERS = TableSpec(
    "raw_customers",
    _string_columns("customer_id", "customer_unique_id") | _address_columns("customer"),
)
RAW_SELLERS = TableSpec(
    "raw_sellers", _string_columns("seller_id") | _address_columns("seller")
)
PRODUCT_MEASURES = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
RAW_PRODUCTS = TableSpec(
    "raw_products",
    _string_columns("product_id", "product_category_name")
    | dict.fromkeys(PRODUCT_MEASURES, "int"),
)
RAW_ORDERS = TableSpec(
    "raw_orders",
    _string_columns("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS),
)
RAW_ITEMS = TableSpec(
    "raw_order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        **_string_columns("product_id", "seller_id", SHIPPING_LIMIT),
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
)
RAW_PAYMENTS = TableSpec(
    "raw_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
)
REVIEW_TIME_COLUMNS = ("review_creation_date", "review_answer_timestamp")
RAW_REVIEWS = TableSpec(
    "raw_reviews",
    {
        **_string_columns("review_id", "order_id"),
        "review_score": "int",
        **_string_columns(
            "review_comment_title", "review_comment_message", *REVIEW_TIME_COLUMNS
        ),
    },
)
RAW_GEOLOCATION = TableSpec(
    "raw_geolocation",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        **_string_columns("geolocation_city", "geolocation_state"),
    },
)
RAW_CATEGORIES = TableSpec(
    "raw_categories",
    _string_columns("product_category_name", "product_category_name_english"),
)

ORDER_SOURCES = (RAW_ORDERS, RAW_ITEMS, RAW_PAYMENTS)
WAREHOUSE_SOURCES = (RAW_CUSTOMERS, RAW_SELLERS, RAW_PRODUCTS, *ORDER_SOURCES)
ALL_SOURCES = (*WAREHOUSE_SOURCES, RAW_REVIEWS, RAW_GEOLOCATION, RAW_CATEGORIES)

# Change data capture (CDC) feeds, which emit the full row on each change. Greater FEED_VERSION_COLUMNS values are newer.

_FEED_TIME_COLUMNS = {"changed_at": TIMESTAMP, "received_at": TIMESTAMP}
ORDER_UPDATES = TableSpec(
    "order_updates", {"update_id": "bigint", **RAW_ORDERS.columns, **_FEED_TIME_COLUMNS}
)
SELLER_UPDATES = TableSpec(
    "seller_updates",
    {"update_id": "bigint", **RAW_SELLERS.columns, **_FEED_TIME_COLUMNS},
)
FEEDS = (ORDER_UPDATES, SELLER_UPDATES)
FEED_VERSION_COLUMNS = ("changed_at", "update_id")

# Staging tables. The cleaning job does not enforce key and length constraints: it also writes rows that violate them.

CUSTOMERS_CLEAN = TableSpec(
    "customers_clean",
    {**RAW_CUSTOMERS.columns, "country": "string"},
    primary_key="customer_id",
    max_lengths={
        "customer_id": 255,
        "customer_unique_id": 255,
        "customer_zip_code_prefix": 20,
        "customer_city": 100,
        "customer_state": 100,
        "country": 100,
    },
)
MERCHANTS_CLEAN = TableSpec(
    "merchants_clean",
    _string_columns("merchant_id")
    | _address_columns("merchant")
    | _string_columns("country"),
    primary_key="merchant_id",
)
PRODUCTS_CLEAN = TableSpec(
    "products_clean",
    _string_columns("product_id", "product_category_name"),
    primary_key="product_id",
)
ORDERS_CLEAN = TableSpec("orders_clean", RAW_ORDERS.columns, primary_key="order_id")
ITEMS_CLEAN = TableSpec(
    "items_clean",
    {
        **_string_columns("order_id", "merchant_id", "product_id", SHIPPING_LIMIT),
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
)
PAYMENTS_CLEAN = TableSpec(
    "payments_clean",
    {
        **_string_columns("order_id", "payment_type"),
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
)
TRANSACTIONS_CLEAN = TableSpec(
    "transactions_clean",
    {
        **_string_columns("order_id", "customer_id", "order_status"),
        **dict.fromkeys(ORDER_TIME_COLUMNS, TIMESTAMP),
        "merchant_id": "string",
        "price": MONEY_TYPE,
        "product_id": "string",
        SHIPPING_LIMIT: TIMESTAMP,
        "payment_type": "string",
        "payment_value": MONEY_TYPE,
        "lifecycle_status": "string",
    },
)

CLEANED_SOURCES = (
    CUSTOMERS_CLEAN,
    MERCHANTS_CLEAN,
    PRODUCTS_CLEAN,
    ORDERS_CLEAN,
    ITEMS_CLEAN,
    PAYMENTS_CLEAN,
)

# Payments are staged as part of the transactions. A separate payments table is only needed for source-grain facts.
STAGING_TABLES = (
    CUSTOMERS_CLEAN,
    MERCHANTS_CLEAN,
    PRODUCTS_CLEAN,
    ORDERS_CLEAN,
    ITEMS_CLEAN,
    TRANSACTIONS_CLEAN,
)
STAR_INPUTS = (CUSTOMERS_CLEAN, MERCHANTS_CLEAN, PRODUCTS_CLEAN, TRANSACTIONS_CLEAN)

# Star schema tables.


def _build_dimension_spec(
    name: str, surrogate_key: str, natural_key: str, columns: dict[str, str]
) -> TableSpec:
    natural_key_columns = (natural_key,)
    return TableSpec(
        name,
        {surrogate_key: "bigint", **columns},
        surrogate_key,
        unique=natural_key_columns,
        not_null=natural_key_columns,
    )


DIM_CUSTOMER = _build_dimension_spec(
    "dim_customer", "customer_key", "customer_id", CUSTOMERS_CLEAN.columns
)
DIM_MERCHANT = _build_dimension_spec(
    "dim_merchant", "merchant_key", "merchant_id", MERCHANTS_CLEAN.columns
)
DIM_PRODUCT = _build_dimension_spec(
    "dim_product", "product_key", "product_id", PRODUCTS_CLEAN.columns
)
DIM_PAYMENT_TYPE = _build_dimension_spec(
    "dim_payment_type",
    "payment_type_key",
    "payment_type",
    _string_columns("payment_type"),
)

_DIM_DATE_COLUMNS = {
    "date_key": "int",
    "full_date": "date",
    "day_of_month": "int",
    "month_number": "int",
    "month_name": "string",
    "quarter_number": "int",
    "year_number": "int",
    "week_of_year": "int",
    "day_of_week_number": "int",
    "day_of_week_name": "string",
    "is_weekend": "boolean",
}
DIM_DATE = TableSpec(
    "dim_date",
    _DIM_DATE_COLUMNS,
    primary_key="date_key",
    unique=("full_date",),
    not_null=tuple(_DIM_DATE_COLUMNS),
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "fact_order_key": "bigint",
        "order_id": "string",
        "customer_key": "bigint",
        **dict.fromkeys(ORDER_DATE_KEYS, "int"),
        **_string_columns("order_status", "lifecycle_status"),
        **dict.fromkeys(ORDER_TIME_COLUMNS, TIMESTAMP),
        "item_count": "int",
        "distinct_product_count": "int",
        "total_item_value": MONEY_TYPE,
        "total_payment_value": MONEY_TYPE,
    },
    primary_key="fact_order_key",
    unique=("order_id",),
    not_null=("order_id", "customer_key"),
    parents={"customer_key": DIM_CUSTOMER, **dict.fromkeys(ORDER_DATE_KEYS, DIM_DATE)},
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    {
        "fact_order_item_key": "bigint",
        "fact_order_key": "bigint",
        "order_id": "string",
        "customer_key": "bigint",
        "merchant_key": "bigint",
        "product_key": "bigint",
        "purchase_date_key": "int",
        "shipping_limit_date_key": "int",
        "order_status": "string",
        PURCHASED: TIMESTAMP,
        SHIPPING_LIMIT: TIMESTAMP,
        "price": MONEY_TYPE,
        "line_total_value": MONEY_TYPE,
    },
    primary_key="fact_order_item_key",
    not_null=("order_id", "customer_key"),
    parents={
        "fact_order_key": FACT_ORDERS,
        "customer_key": DIM_CUSTOMER,
        "merchant_key": DIM_MERCHANT,
        "product_key": DIM_PRODUCT,
        "purchase_date_key": DIM_DATE,
        "shipping_limit_date_key": DIM_DATE,
    },
)
FACT_PAYMENTS = TableSpec(
    "fact_payments",
    {
        "fact_payment_key": "bigint",
        "fact_order_key": "bigint",
        "order_id": "string",
        "customer_key": "bigint",
        "payment_type_key": "bigint",
        "purchase_date_key": "int",
        "payment_sequential": "int",
        "payment_value": MONEY_TYPE,
        "order_status": "string",
        PURCHASED: TIMESTAMP,
    },
    primary_key="fact_payment_key",
    not_null=("order_id", "customer_key"),
    parents={
        "fact_order_key": FACT_ORDERS,
        "customer_key": DIM_CUSTOMER,
        "payment_type_key": DIM_PAYMENT_TYPE,
        "purchase_date_key": DIM_DATE,
    },
)

DIMENSIONS = (DIM_CUSTOMER, DIM_MERCHANT, DIM_PRODUCT, DIM_PAYMENT_TYPE, DIM_DATE)
DETAIL_FACTS = (FACT_ORDER_ITEMS, FACT_PAYMENTS)
FACTS = (FACT_ORDERS, *DETAIL_FACTS)
STAR_TABLES = (*DIMENSIONS, *FACTS)


def get_stored_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of a star schema table as stored, which adds a load timestamp column to fact tables."""
    return (
        replace(spec, columns={**spec.columns, LOAD_TIME: TIMESTAMP})
        if spec in FACTS
        else spec
    )
