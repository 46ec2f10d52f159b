"""Star schema joins that add dimension attributes to the fact table without dropping or duplicating rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ordermart.models.geography import get_seller_locations
from ordermart.models.gold import DATE_COLUMNS
from ordermart.models.mart import Mart
from ordermart.operators.joins import lookup

_CUSTOMER_ATTRIBUTES = (
    "customer_city",
    "customer_state",
    "customer_region",
    "customer_segment",
)
_PRODUCT_ATTRIBUTES = ("category", "product_id")
_SELLER_ATTRIBUTES = ("seller_state", "seller_zip_code_prefix")


def get_unique_products(mart: Mart) -> DataFrame:
    """Deduplicate the product dimension by `product_pk`, using the minimum category name as `category`."""
    return (
        mart["dim_products"]
        .groupBy("product_pk")
        .agg(
            F.min("product_category_name_en").alias("category"),
            F.min("product_id").alias("product_id"),
        )
    )


def with_date_attributes(
    df: DataFrame, mart: Mart, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Join date dimension attributes on `date_col`. They are null for dates outside the dimension.

    The date dimension has one row per day (about 4,000) regardless of data volume, so it is always broadcast.
    """
    return lookup(
        df,
        broadcast(
            mart["dim_date"].select(col("date_day").alias(date_col), *attributes)
        ),
        date_col,
    )


def join_dimensions(mart: Mart, *attributes: str) -> DataFrame:
    """Return fact rows with the given attributes, null for unmatched keys. Only the required dimensions are joined."""
    df = mart["fct_order"]
    unknown_cols = set(attributes) - {
        *_CUSTOMER_ATTRIBUTES,
        *_PRODUCT_ATTRIBUTES,
        *_SELLER_ATTRIBUTES,
        *DATE_COLUMNS,
        *df.columns,
    }
    if unknown_cols:
        raise ValueError(f"no dimension has {sorted(unknown_cols)}")
    if dim_cols := [name for name in attributes if name in DATE_COLUMNS]:
        df = with_date_attributes(df, mart, "order_purchase_date", dim_cols)
    if dim_cols := [name for name in attributes if name in _SELLER_ATTRIBUTES]:
        df = lookup(
            df, get_seller_locations(mart).select("seller_id", *dim_cols), "seller_id"
        )
    if dim_cols := [name for name in attributes if name in _PRODUCT_ATTRIBUTES]:
        df = lookup(
            df, get_unique_products(mart).select("product_pk", *dim_cols), "product_pk"
        )
    if dim_cols := [name for name in attributes if name in _CUSTOMER_ATTRIBUTES]:
        df = lookup(
            df, mart["dim_customers"].select("customer_pk", *dim_cols), "customer_pk"
        )
    return df


def join_dimensions_in_calendar(mart: Mart, *attributes: str) -> DataFrame:
    """Like `join_dimensions`, but add `date_day` and drop purchase dates not in `dim_date`, such as placeholders."""
    return join_dimensions(mart, "date_day", *attributes).dropna(subset="date_day")


def aggregate_facts(
    mart: Mart, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute named aggregates over the fact table, grouped by fact columns or dimension attributes."""
    return (
        join_dimensions(mart, *group_cols)
        .groupBy(*group_cols)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
