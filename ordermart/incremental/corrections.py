"""Identify and recompute the gold rows affected by a change to bronze.

A change is any set of rows inserted into or deleted from any bronze tables. Each correction follows the model's joins
from those rows to the affected keys, fetches the current upstream rows for those keys, and rebuilds them using the
model definition. Corrections are therefore order-independent and idempotent, and a row with no join match is
reprocessed when its matching row arrives.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermart.models import gold
from ordermart.models.mart import Mart
from ordermart.sources.clustered import Keys
from ordermart.storage import materialize

# Returns a silver model's rows for the given keys, with the change already applied.
FetchByKeys = Callable[[str, Keys], DataFrame]


class Correction(NamedTuple):
    """The full set of replacement rows for the affected `keys` of a gold table. A key may have no rows left."""

    keys: Keys
    rows: DataFrame


def facts_of(order_keys: Keys, fetch: FetchByKeys, work: str) -> DataFrame:
    """Build the fact rows for the given orders.

    Keys and order headers are materialized in the `work` directory, which must exist for as long as the result is used.
    """
    headers = materialize(fetch("stg_orders", order_keys), work)
    customers = fetch("stg_customers", Keys.of("customer_id", [headers], work))
    return gold.fct_order(
        fetch("stg_order_items", order_keys),
        headers,
        customers,
        fetch("stg_order_payments", order_keys),
    )


def correct_fact(changed: Mart, fetch: FetchByKeys, work: str) -> Correction:
    """Recompute orders whose line items, headers, payments or customer rows (joined on `customer_id`) changed."""
    direct_changes = [
        changed[model]
        for model in ("stg_order_items", "stg_orders", "stg_order_payments")
    ]
    matched_orders = fetch(
        "stg_orders", Keys.of("customer_id", [changed["stg_customers"]], work)
    )
    order_keys = Keys.of("order_id", [*direct_changes, matched_orders], work)
    return Correction(order_keys, facts_of(order_keys, fetch, work))


def correct_products(changed: Mart, fetch: FetchByKeys, work: str) -> Correction:
    """Recompute products whose source rows or category translations changed."""
    matched_products = fetch(
        "stg_products",
        Keys.of("product_category_name", [changed["stg_product_category"]], work),
    )
    product_keys = Keys.of(
        "product_id", [changed["stg_products"], matched_products], work
    )
    products = fetch("stg_products", product_keys)
    translations = fetch(
        "stg_product_category", Keys.of("product_category_name", [products], work)
    )
    return Correction(product_keys, gold.dim_products(products, translations))


def correct_customers(changed: Mart, fetch: FetchByKeys, work: str) -> Correction:
    """Recompute unique customers whose source rows or order headers (joined on `customer_id`) changed."""
    matched_customers = fetch(
        "stg_customers", Keys.of("customer_id", [changed["stg_orders"]], work)
    )
    customer_keys = Keys.of(
        "customer_unique_id", [changed["stg_customers"], matched_customers], work
    )
    customers = fetch("stg_customers", customer_keys)
    return Correction(
        customer_keys,
        gold.dim_customers(
            customers, fetch("stg_orders", Keys.of("customer_id", [customers], work))
        ),
    )


CORRECTIONS = {
    "dim_customers": correct_customers,
    "dim_products": correct_products,
    "fct_order": correct_fact,
}
