"""The warehouse's data quality checks, with summary reports and queries for failing rows."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.domain import ORDER_STATUSES
from ordermart.models.mart import MartSource, open_mart
from ordermart.quality.checks import (
    AcceptedValues,
    SatisfiesPredicate,
    NotNegative,
    NotNull,
    Relationship,
    Unique,
    describe,
    evaluate_checks,
    get_failing_rows,
    count_check_rows,
)

# Columns to check, by model. Keys must be unique and non-null; amounts must be non-null and non-negative.
PRIMARY_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_sellers": "seller_id",
    "stg_products": "product_id",
    "stg_product_category": "product_category_name",
    "fct_order": "order_item_pk",
}
AMOUNT_COLUMNS = {
    "stg_order_items": ("price", "freight_value"),
    "stg_order_payments": ("payment_installments", "payment_value"),
    "stg_order_reviews": ("review_score",),
    "fct_order": ("item_price",),
}
REQUIRED_COLUMNS = {
    "stg_customers": ("customer_unique_id",),
    "stg_geolocation": ("geolocation_zip_code_prefix",),
    "stg_orders": ("customer_id",),
    "stg_order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "stg_order_payments": ("order_id", "payment_sequential", "payment_type"),
    "stg_order_reviews": ("review_id",),
    "fct_order": ("customer_pk", "is_delivery_delayed"),
}

STANDARD_CHECKS = (
    *(
        check_cls(model, key)
        for model, key in PRIMARY_KEYS.items()
        for check_cls in (Unique, NotNull)
    ),
    *(
        check_cls(model, column)
        for model in AMOUNT_COLUMNS
        for column in AMOUNT_COLUMNS[model]
        for check_cls in (NotNull, NotNegative)
    ),
    *(
        NotNull(model, column)
        for model in REQUIRED_COLUMNS
        for column in REQUIRED_COLUMNS[model]
    ),
    Relationship("fct_order", "customer_pk", "dim_customers", "customer_pk"),
    SatisfiesPredicate(
        "fct_order", "is_delivery_delayed", "is_delivery_delayed IN (0, 1)"
    ),
)

ORDER_STATUS_CHECK = AcceptedValues("stg_orders", "order_status", ORDER_STATUSES)
EXTENDED_CHECKS = (
    *STANDARD_CHECKS,
    NotNull("fct_order", "product_pk"),
    NotNegative("fct_order", "item_freight_value"),
    ORDER_STATUS_CHECK,
)

# Rule name -> (later, earlier) order timestamps. The first must not precede the second.
MILESTONE_RULES = {
    "approval_after_purchase": ("order_approved_at", "order_purchase_at"),
    "carrier_after_approval": ("order_delivered_carrier_at", "order_approved_at"),
    "delivery_after_carrier": (
        "order_delivered_customer_at",
        "order_delivered_carrier_at",
    ),
}


def quality_report(spark: SparkSession, source: MartSource) -> DataFrame:
    """Run the 39 standard checks on silver and gold. Pass `Mart.published(spark)` to test a built warehouse.

    Every check is evaluated and produces one row; use `all_passed` to reduce the report to a boolean.
    """
    return evaluate_checks(open_mart(spark, source), STANDARD_CHECKS)


def extended_quality_report(spark: SparkSession, source: MartSource) -> DataFrame:
    """Run the standard checks plus three more: the fact table's product key and freight, and the order status."""
    return evaluate_checks(open_mart(spark, source), EXTENDED_CHECKS)


def lines_with_nulls(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the silver order lines that fail not-null checks, once per null column."""
    checks = [
        check
        for check in STANDARD_CHECKS
        if isinstance(check, NotNull) and check.model == "stg_order_items"
    ]
    return get_failing_rows(
        open_mart(spark, source),
        "column_name",
        {check.column: check for check in checks},
    )


def lines_with_negative_amounts(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the bronze order lines with a negative price or freight, which silver silently drops."""
    checks = {
        column: NotNegative("raw_order_items", column)
        for column in AMOUNT_COLUMNS["stg_order_items"]
    }
    return get_failing_rows(open_mart(spark, source), "column_name", checks)


def milestones_out_of_order(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the order headers whose milestone timestamps are out of sequence, once per violated rule."""
    checks = {
        name: SatisfiesPredicate("stg_orders", later, f"{later} >= {earlier}")
        for name, (later, earlier) in MILESTONE_RULES.items()
    }
    return get_failing_rows(open_mart(spark, source), "rule_name", checks)


def repeated_keys(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the duplicate key values that fail uniqueness checks, with their row counts."""
    checks = [check for check in STANDARD_CHECKS if isinstance(check, Unique)]
    duplicates = (
        count_check_rows(open_mart(spark, source), checks)
        .filter("rows > 1")
        .join(describe(spark, checks), "check")
    )
    return duplicates.selectExpr(
        "model", "column_name", "key AS key_value", "rows AS occurrences"
    )


def orphan_lines(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the order ids of lines with no header. Only header ids are trimmed, so padded line ids are orphans."""
    return Relationship(
        "stg_order_items", "order_id", "stg_orders", "order_id"
    ).violations(open_mart(spark, source))


def unknown_statuses(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the order statuses that are not in the accepted list, with their row counts."""
    return ORDER_STATUS_CHECK.violations(open_mart(spark, source))
