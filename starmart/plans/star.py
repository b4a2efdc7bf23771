"""Build the star schema from staging tables: dimensions first, then the order fact, then the detail facts."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame

from starmart.operators.columns import require_all_columns
from starmart.operators.joins import resolve_surrogate_keys
from starmart.operators.skew import find_hot_keys
from starmart.plans import dimensions, facts, staging, tables
from starmart.plans.facts import Grain
from starmart.plans.gathered import GatheredOrders, gather_sources, gather_transactions
from starmart.schema import TableSpec
from starmart.session import run_concurrently, map_concurrently
from starmart.sources.scratch import materialize

Tables = Mapping[str, DataFrame]

_ITEM_IDS = ("merchant_id", "product_id")


def get_star_inputs(grain: Grain) -> tuple[TableSpec, ...]:
    """Return the specs of the staging tables needed to build the star schema at the given grain."""
    sources = (tables.ORDERS_CLEAN, tables.ITEMS_CLEAN, tables.PAYMENTS_CLEAN)
    return tables.STAR_INPUTS + (sources if grain is Grain.SOURCE else ())


def build_star(
    staged: Tables,
    grain: Grain = Grain.TRANSACTION,
    persist_table: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    finished: Tables | None = None,
    persist_lines: Callable[
        [Callable[[], DataFrame]], DataFrame
    ] = lambda builder: materialize(builder()),
) -> dict[str, DataFrame]:
    """Build the eight star schema tables, keyed by name. At the default grain, join fan-out inflates amounts.

    Each table is passed to ``persist_table``, which may store it, and downstream tables are built from the result.
    Tables in ``finished`` are reused as is. ``persist_lines`` receives a function that builds the numbered item lines
    with their keys, and returns the stored lines. Fails fast, listing all columns missing from the staging tables.
    """
    require_all_columns(
        staged, {spec.name: spec.columns for spec in get_star_inputs(grain)}
    )
    transactions = staged["transactions_clean"]
    spark = transactions.sparkSession
    star = dict(finished or {})

    def build_missing_tables(**builders: Callable[[], DataFrame]) -> None:
        missing = [name for name in builders if name not in star]
        star.update(
            map_concurrently(
                spark, lambda name: persist_table(name, builders[name]()), missing
            )
        )

    build_missing_tables(
        dim_customer=lambda: dimensions.CUSTOMER.build(staged["customers_clean"]),
        dim_merchant=lambda: dimensions.MERCHANT.build(staged["merchants_clean"]),
        dim_product=lambda: dimensions.PRODUCT.build(staged["products_clean"]),
        dim_payment_type=lambda: dimensions.build_payment_type_dimension(transactions),
        dim_date=lambda: dimensions.build_transaction_date_dimension(transactions),
    )
    get_gathered_orders = cache(
        lambda: _try_gather_orders(staged, grain, star["dim_customer"])
    )
    get_lines = cache(
        lambda: (
            get_gathered_orders().lines
            if get_gathered_orders()
            else _build_detail_lines(staged, star, grain)
        )
    )
    build_missing_tables(
        fact_orders=lambda: (
            get_gathered_orders().fact
            if get_gathered_orders()
            else _build_order_fact(staged, grain, star["dim_customer"])
        )
    )
    if any(spec.name not in star for spec in tables.DETAIL_FACTS):
        add_keys = partial(
            facts.with_item_keys,
            dim_merchant=star["dim_merchant"],
            dim_product=star["dim_product"],
        )
        item_lines = persist_lines(
            lambda: resolve_surrogate_keys(
                get_lines()[0], facts.LINE_KEY, _ITEM_IDS, add_keys
            )
        )
        payment_lines = get_lines()[1] if grain is Grain.SOURCE else item_lines
        build_missing_tables(
            fact_order_items=lambda: facts.build_item_fact(item_lines),
            fact_payments=lambda: facts.build_payment_fact(
                facts.with_payment_keys(payment_lines, star["dim_payment_type"])
            ),
        )
    return {spec.name: star[spec.name] for spec in tables.STAR_TABLES}


def _try_gather_orders(
    staged: Tables, grain: Grain, dim_customer: DataFrame
) -> GatheredOrders | None:
    """Build orders and lines in a single sort. Return None if any order is a hot key, as splitting it requires joins."""
    if grain is Grain.SOURCE:
        gather = gather_sources
        inputs = [
            staged["orders_clean"],
            staged["items_clean"],
            staged["payments_clean"],
        ]
    else:
        gather = gather_transactions
        inputs = [staged["transactions_clean"]]
    hot_keys = set(find_hot_keys(inputs, "order_id"))
    if grain is Grain.SOURCE:
        hot_keys.discard(None)
    return None if hot_keys else gather(*inputs, dim_customer)


def _build_order_fact(
    staged: Tables, grain: Grain, dim_customer: DataFrame
) -> DataFrame:
    return facts.build_order_fact(
        facts.assign_order_keys(_build_order_summary(staged, grain)), dim_customer
    )


def _build_order_summary(staged: Tables, grain: Grain) -> DataFrame:
    if grain is Grain.SOURCE:
        return facts.summarize_sources(
            staged["orders_clean"], staged["items_clean"], staged["payments_clean"]
        )
    return facts.summarize_transactions(staged["transactions_clean"])


def _build_detail_lines(staged: Tables, star: Tables, grain: Grain) -> list[DataFrame]:
    """Build the lines for the item and payment facts. At transaction grain they share a single sort."""
    orders = star["fact_orders"]
    if grain is Grain.SOURCE:
        details = staging.select_item_details(
            staged["items_clean"]
        ), staging.select_payment_details(staged["payments_clean"])
        return run_concurrently(
            orders.sparkSession,
            [partial(facts.source_lines, df, orders) for df in details],
        )
    return [
        facts.build_transaction_lines(
            staged["transactions_clean"], orders, star["dim_customer"]
        )
    ] * 2
