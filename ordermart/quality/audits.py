"""Audits of the data that the models silently drop, set to null or duplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ordermart.functions.labels import first_matching_label
from ordermart.functions.money import to_money_total, total
from ordermart.models.mart import MartSource, open_mart
from ordermart.models.orders import PAYMENT_TOLERANCE, compute_order_balances
from ordermart.models.silver import SILVER_MODELS, SilverModel, stg_order_items
from ordermart.operators.joins import lookup
from ordermart.quality.checks import Relationship, describe, count_check_rows
from ordermart.session import side_by_side, union_all
from ordermart.sources.warehouse import Warehouse

FOREIGN_KEYS = (
    Relationship("fct_order", "customer_pk", "dim_customers", "customer_pk"),
    Relationship("fct_order", "product_pk", "dim_products", "product_pk"),
    Relationship("fct_order", "order_purchase_date", "dim_date", "date_day"),
    Relationship("fct_order", "seller_id", "stg_sellers", "seller_id"),
    Relationship("stg_order_payments", "order_id", "stg_orders", "order_id"),
    Relationship("stg_order_reviews", "order_id", "stg_orders", "order_id"),
    Relationship("stg_orders", "customer_id", "stg_customers", "customer_id"),
    Relationship(
        "stg_customers",
        "customer_zip_code_prefix",
        "stg_geolocation",
        "geolocation_zip_code_prefix",
    ),
)


def silver_reject_quarantine(
    spark: SparkSession, source: MartSource, target: str | None = None
) -> DataFrame:
    """Write the bronze rows that silver rejects to `quarantine.<table>`, and count them by failing column and reason."""
    mart = open_mart(spark, source)
    warehouse = Warehouse.at(spark, target)

    def quarantine_rejects(model: SilverModel) -> DataFrame:
        quarantined_df = warehouse.publish_table(
            model.rejected(mart[model.source]), model.source, "quarantine"
        )
        return quarantined_df.selectExpr(
            f"'{model.source}' AS table_name",
            "rejected_column AS column_name",
            "rejected_reason AS reason",
        )

    rejected_df = union_all(
        side_by_side(spark, quarantine_rejects, SILVER_MODELS.values())
    )
    return rejected_df.groupBy(*rejected_df.columns).agg(
        count("*").alias("rejected_rows")
    )


def cast_failure_audit(spark: SparkSession, source: MartSource) -> DataFrame:
    """Count null, unparseable and converted values per timestamp or coordinate column, in the rows that silver keeps."""
    mart = open_mart(spark, source)

    def count_casts(model: SilverModel) -> DataFrame:
        count_exprs = [
            f"named_struct('column_name', '{column}', 'given', count({column}), 'read', count({model.cleaned(column)}))"
            for column in model.parsed
        ]
        totals = model.kept(mart[model.source]).selectExpr(
            "count(*) AS rows", f"array({', '.join(count_exprs)}) AS counts"
        )
        return totals.selectExpr(
            f"'{model.source}' AS table_name", "rows", "inline(counts)"
        )

    return union_all(
        count_casts(model) for model in SILVER_MODELS.values() if model.parsed
    ).selectExpr(
        "table_name",
        "column_name",
        "rows - given AS null_rows",
        "given - read AS failed_rows",
        "read AS converted_rows",
    )


def fact_loss_audit(spark: SparkSession, source: MartSource) -> DataFrame:
    """Summarize bronze order items by outcome: where they were dropped, or whether they yield one or several fact rows.

    The fact table is not built. An item's join fan-out is the number of customer rows matching its order's headers.
    """
    mart = open_mart(spark, source)
    customer_counts = (
        mart["stg_customers"].groupBy("customer_id").agg(count("*").alias("holders"))
    )
    headers = lookup(
        mart["stg_orders"].select("order_id", "customer_id"),
        customer_counts,
        "customer_id",
    )
    order_fanouts = headers.groupBy("order_id").agg(
        F.sum(coalesce("holders", lit(0))).alias("yield")
    )

    is_rejected = stg_order_items.rejection().isNotNull()
    fanout = col("yield")
    outcome = first_matching_label(
        [
            (is_rejected, "rejected"),
            (fanout.isNull(), "no_order"),
            (fanout == 0, "no_customer"),
            (fanout == 1, "single"),
        ],
        "multiplied",
    )
    return (
        lookup(mart["raw_order_items"], order_fanouts, "order_id")
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("item_rows"),
            F.sum(when(~is_rejected & fanout.isNotNull(), fanout).otherwise(0)).alias(
                "fact_rows"
            ),
            total("price").alias("price_total"),
        )
    )


def star_integrity_audit(spark: SparkSession, source: MartSource) -> DataFrame:
    """For each foreign key, count the child rows whose key is null, has no parent row, or matches multiple parents."""
    key, parent_count = col("key"), col("parents")
    conditions = {
        "child_rows": lit(True),
        "null_rows": key.isNull(),
        "orphan_rows": key.isNotNull() & (parent_count == 0),
        "ambiguous_rows": parent_count > 1,
    }
    grouped_counts = count_check_rows(open_mart(spark, source), FOREIGN_KEYS).groupBy(
        "check"
    )
    totals = grouped_counts.agg(
        *(
            F.sum(when(condition, col("rows"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    report = describe(spark, FOREIGN_KEYS).join(totals, "check", "left").fillna(0)
    return report.selectExpr(
        "model AS child_model", "column_name AS child_column", *conditions
    )


def payment_reconciliation(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return orders with no payments, no items, or payments that differ from price plus freight by more than a cent."""
    mart = open_mart(spark, source)
    difference = to_money_total(col("paid_total") - col("items_total"))
    finding = first_matching_label(
        [
            (col("payments") == 0, "no_payment"),
            (col("items") == 0, "no_items"),
            (difference > PAYMENT_TOLERANCE, "overpaid"),
            (difference < -PAYMENT_TOLERANCE, "underpaid"),
        ]
    )
    balances = compute_order_balances(
        mart["stg_order_items"], mart["stg_order_payments"]
    )
    findings = balances.withColumns(
        {"difference": difference, "finding": finding}
    ).drop("items", "payments")
    return findings.dropna(subset="finding")
