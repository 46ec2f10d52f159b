"""Payment method reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from ordermart.functions.money import safe_divide, total
from ordermart.functions.times import month_key
from ordermart.models.mart import MartSource, open_mart
from ordermart.operators.joins import lookup
from ordermart.quality.refinements import standardize_payment_type


def payment_mix(spark: SparkSession, source: MartSource) -> DataFrame:
    """Aggregate payments, orders, amount, mean installments and monthly value share by purchase month and payment type.

    A payment's month comes from the earliest purchase time among its order's headers, and is null if there is none.
    """
    mart = open_mart(spark, source)
    order_months = (
        mart["stg_orders"]
        .groupBy("order_id")
        .agg(month_key(F.min("order_purchase_at")).alias("month_start_date"))
    )
    dated_payments = lookup(
        standardize_payment_type(spark, mart), order_months, "order_id"
    )
    mix_df = dated_payments.groupBy("month_start_date", "payment_type").agg(
        count("*").alias("payments"),
        count_distinct("order_id").alias("orders"),
        total("payment_value").alias("paid"),
        avg("payment_installments").alias("mean_installments"),
    )
    monthly_total = F.sum("paid").over(Window.partitionBy("month_start_date"))
    return mix_df.withColumn("value_share", safe_divide(col("paid"), monthly_total))
