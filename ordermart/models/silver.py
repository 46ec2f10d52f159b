"""Silver layer: row-level cleaning of each bronze table.

Models are declarative. The DataFrame, view SQL and rejection reasons are all generated from one definition, so they
stay in sync. Filters apply to the raw values, before any trimming, and no model deduplicates rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.cleaning import (
    city_name,
    or_default,
    recase,
    safe_decimal,
    safe_timestamp,
    state_code,
    strip,
)
from ordermart.models.domain import NO_MESSAGE, NO_TITLE
from ordermart.operators.rows import (
    filter_by_minimums,
    project_columns,
    minimums_predicate,
    not_null_predicate,
    filter_not_null,
)
from ordermart.sources.schemas import BRONZE_SCHEMAS

CleaningRule = Callable[[str], str]


@dataclass(frozen=True)
class SilverModel:
    """Cleaning rules for a bronze table, keyed by raw column name. Unlisted columns pass through unchanged.

    `tidied` rules never return null for non-null input. `parsed` rules return null for input they cannot parse.
    """

    source: str
    required: Sequence[str]
    minimums: Mapping[str, int] = field(default_factory=dict)
    tidied: Mapping[str, CleaningRule] = field(default_factory=dict)
    parsed: Mapping[str, CleaningRule] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.source.replace("raw_", "stg_", 1)

    def __call__(self, raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Filter and clean a batch or streaming DataFrame, passing through the extra columns listed in `carry`."""
        return project_columns(
            self.kept(raw), self.columns() | {column: column for column in carry}
        )

    def kept(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that pass validation, without cleaning them."""
        return filter_by_minimums(filter_not_null(raw, self.required), self.minimums)

    def columns(self) -> dict[str, str]:
        """Return the SQL expression for each silver column."""
        return {
            self.renamed.get(column, column): self.cleaned(column)
            for column in BRONZE_SCHEMAS[self.source].names
        }

    def cleaned(self, column: str) -> str:
        rule = self.tidied.get(column) or self.parsed.get(column)
        return rule(column) if rule else column

    def view_query(self, table: str) -> str:
        """Render the model as a SQL query over a catalog table."""
        select_list = ",\n  ".join(
            f"{expression} AS {name}" for name, expression in self.columns().items()
        )
        return f"SELECT\n  {select_list}\nFROM {table}\nWHERE {not_null_predicate(self.required)} AND {minimums_predicate(self.minimums)}"

    def rejection(self) -> Column:
        """Return a struct of a raw row's first failing column and the rejection reason, or null if the row is valid."""
        when_clauses = []
        for column in BRONZE_SCHEMAS[self.source].names:
            struct_prefix = (
                f"named_struct('rejected_column', '{column}', 'rejected_reason'"
            )
            if column in self.required or column in self.minimums:
                when_clauses.append(
                    f"WHEN {column} IS NULL THEN {struct_prefix}, 'missing')"
                )
            if column in self.minimums:
                when_clauses.append(
                    f"WHEN {column} < {self.minimums[column]} THEN {struct_prefix}, 'below_minimum')"
                )
        return expr(f"CASE {' '.join(when_clauses)} END")

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, with `rejected_column` and `rejected_reason` added."""
        rejected_df = raw.withColumn("_rejection", self.rejection()).filter(
            "_rejection IS NOT NULL"
        )
        return rejected_df.select(*raw.columns, "_rejection.*")


_ORDER_TIMESTAMP_COLUMNS = {
    "order_purchase_timestamp": "order_purchase_at",
    "order_approved_at": "order_approved_at",
    "order_delivered_carrier_date": "order_delivered_carrier_at",
    "order_delivered_customer_date": "order_delivered_customer_at",
    "order_estimated_delivery_date": "order_estimated_delivery_at",
}
_REVIEW_TIMESTAMP_COLUMNS = {
    "review_creation_date": "review_creation_at",
    "review_answer_timestamp": "review_answer_at",
}

stg_orders = SilverModel(
    "raw_orders",
    required=("order_id", "customer_id"),
    tidied={
        "order_id": strip,
        "customer_id": strip,
        "order_status": partial(recase, case="upper"),
    },
    parsed=dict.fromkeys(_ORDER_TIMESTAMP_COLUMNS, safe_timestamp),
    renamed=_ORDER_TIMESTAMP_COLUMNS,
)
stg_order_items = SilverModel(
    "raw_order_items",
    required=("order_id", "order_item_id"),
    minimums={"price": 0, "freight_value": 0},
    parsed={"shipping_limit_date": safe_timestamp},
    renamed={"shipping_limit_date": "shipping_limit_at"},
)
stg_order_payments = SilverModel(
    "raw_order_payments",
    required=("order_id",),
    minimums={"payment_installments": 1, "payment_value": 0},
)
stg_order_reviews = SilverModel(
    "raw_order_reviews",
    required=("review_id", "order_id"),
    tidied={
        "review_comment_title": partial(or_default, default=NO_TITLE),
        "review_comment_message": partial(or_default, default=NO_MESSAGE),
    },
    parsed=dict.fromkeys(_REVIEW_TIMESTAMP_COLUMNS, safe_timestamp),
    renamed=_REVIEW_TIMESTAMP_COLUMNS,
)
stg_customers = SilverModel(
    "raw_customers", required=("customer_id", "customer_unique_id")
)
stg_sellers = SilverModel(
    "raw_sellers",
    required=("seller_id",),
    tidied={"seller_id": strip, "seller_city": city_name, "seller_state": state_code},
)
stg_products = SilverModel(
    "raw_products",
    required=("product_id",),
    tidied={"product_id": strip, "product_category_name": strip},
)
stg_geolocation = SilverModel(
    "raw_geolocation",
    required=("geolocation_zip_code_prefix",),
    parsed={"geolocation_lat": safe_decimal, "geolocation_lng": safe_decimal},
)
stg_product_category = SilverModel(
    "raw_product_category",
    required=("string_field_0", "string_field_1"),
    tidied={"string_field_0": strip, "string_field_1": strip},
    renamed={
        "string_field_0": "product_category_name",
        "string_field_1": "product_category_name_english",
    },
)

SILVER_MODELS = {
    model.name: model
    for model in (
        stg_orders,
        stg_order_items,
        stg_order_payments,
        stg_order_reviews,
        stg_customers,
        stg_sellers,
        stg_products,
        stg_geolocation,
        stg_product_category,
    )
}


def stg_order_updates(raw: DataFrame) -> DataFrame:
    """Clean the update feed with the `stg_orders` rules, keeping `update_id` and `exported_at`. Does not deduplicate."""
    return stg_orders(raw, carry=("update_id", "exported_at"))
