"""Models that predict delivery time and late deliveries at purchase time.

Both are generalised linear models over features known at checkout: promised delivery days, distance from the
farthest seller, basket size and weight, month, and that seller's delivery performance before the cutoff.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from ordermart.functions.geo import haversine_km
from ordermart.functions.times import (
    MICROS_PER_HOUR,
    date_key,
    days_between,
    micros_between,
)
from ordermart.models.domain import CALENDAR_END, CALENDAR_START, TRAINING_CUTOFF
from ordermart.models.geography import (
    get_seller_locations,
    with_coordinates,
    get_zip_coordinates,
)
from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.operators.joins import find_hot_keys, lookup, salted_lookup
from ordermart.reports.star import with_date_attributes
from ordermart.storage import materialize

# Huber loss is quadratic for residuals (in log days) up to this width and linear beyond, limiting placeholder outliers.
HUBER_WIDTH, HUBER_PASSES = 0.4, 3
# Shrink each seller's performance toward the global mean, as if they had this many additional average orders.
PRIOR_ORDERS = 20


def late_delivery_model(
    spark: SparkSession, source: MartSource, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for orders purchased from `cutoff` on, with the outcome if known."""
    features_df = build_checkout_features(open_mart(spark, source), cutoff)
    scored_df = _fit_and_score(features_df, col("is_late"), "binomial")
    return scored_df.select(
        "order_id", "is_late", col("prediction").alias("late_probability")
    )


def delivery_days_model(
    spark: SparkSession, source: MartSource, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to delivery for orders purchased from `cutoff` on, with the actual whole days if known.

    Fitting on the log scale targets the median, which suits a long-tailed duration evaluated by absolute error.
    """
    features_df = build_checkout_features(open_mart(spark, source), cutoff)
    scored_df = _fit_and_score(
        features_df, _log_days("actual_delivery_days"), "gaussian", HUBER_PASSES
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return scored_df.select(
        "order_id", "actual_delivery_days", predicted_days.alias("predicted_days")
    )


def build_checkout_features(mart: Mart, cutoff: date) -> DataFrame:
    """Return labels, the `is_history` training flag and `features` for each order with no conflicting headers."""
    promised_days = micros_between(
        "order_purchase_at", "order_estimated_delivery_at"
    ) / (24 * MICROS_PER_HOUR)
    # An estimate outside the calendar range is a placeholder, so treat it as missing.
    has_valid_estimate = date_key("order_estimated_delivery_at").between(
        CALENDAR_START, CALENDAR_END
    )
    orders_df = _with_route_features(_get_consistent_orders(mart), mart).select(
        "order_id",
        "seller_id",
        "month_of_year",
        "lines",
        "weight_g",
        "km",
        when(has_valid_estimate, _clip_at_zero(promised_days)).alias("promised"),
        (col("purchased") < cutoff).alias("is_history"),
        (col("order_delivered_customer_at") > col("order_estimated_delivery_at"))
        .cast("long")
        .alias("is_late"),
        days_between("order_purchase_at", "order_delivered_customer_at").alias(
            "actual_delivery_days"
        ),
    )
    km, promised_days = col("km"), col("promised")
    numeric_features = [
        promised_days / 10,
        log1p(promised_days),
        km / 1000,
        sqrt(km / 1000),
        log("lines"),
        log1p("weight_g"),
    ]
    features = [
        col("seller_record"),
        *(coalesce(feature, lit(0.0)) for feature in numeric_features),
        *(isnull(name) for name in ("promised", "km", "lines")),
        *(col("month_of_year") == month for month in range(2, 13)),
    ]
    feature_array = array(*(feature.cast("double") for feature in features)).alias(
        "features"
    )
    enriched_df = _with_seller_history(materialize(orders_df))
    return materialize(
        enriched_df.select(
            "order_id", "is_history", "is_late", "actual_delivery_days", feature_array
        )
    )


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0).otherwise(value)


def _log_days(days_col: str) -> Column:
    return log1p(_clip_at_zero(col(days_col)))


def _get_consistent_orders(mart: Mart) -> DataFrame:
    """Return deduplicated orders within the calendar range, excluding those with conflicting headers."""
    orders_df = mart["stg_orders"]
    header = struct(*(column for column in orders_df.columns if column != "order_id"))
    header_bounds_df = orders_df.groupBy("order_id").agg(
        F.min(header).alias("header"), F.max(header).alias("other")
    )
    consistent_df = header_bounds_df.filter("header = other").select(
        "order_id", "header.*"
    )
    dated_df = consistent_df.withColumn("purchased", date_key("order_purchase_at"))
    return with_date_attributes(dated_df, mart, "purchased", ["month_of_year"]).dropna(
        subset="month_of_year"
    )


def _with_route_features(orders_df: DataFrame, mart: Mart) -> DataFrame:
    """Add each order's line count (`lines`), total `weight_g`, farthest `seller_id` and distance to it in `km`."""
    coordinates_df = get_zip_coordinates(mart)
    prefixes_df = (
        mart["stg_customers"]
        .groupBy("customer_id")
        .agg(F.min("customer_zip_code_prefix").alias("prefix"))
    )
    geocoded_df = materialize(
        with_coordinates(
            lookup(orders_df, prefixes_df, "customer_id"),
            coordinates_df,
            "prefix",
            "to",
        )
    )

    sellers_df = with_coordinates(
        get_seller_locations(mart), coordinates_df, "seller_zip_code_prefix", "from"
    )
    grams = _clip_at_zero(col("product_weight_g")).cast("double")
    weights_df = (
        mart["stg_products"].groupBy("product_id").agg(F.max(grams).alias("grams"))
    )
    lines_df = lookup(
        lookup(mart["stg_order_items"], sellers_df, "seller_id"),
        weights_df,
        "product_id",
    )
    destinations_df = geocoded_df.select("order_id", "to_lat", "to_lng")
    hot_keys = find_hot_keys(mart["stg_order_items"], "order_id")
    lines_df = salted_lookup(lines_df, destinations_df, "order_id", "inner", hot_keys)
    km = haversine_km(*map(col, ("from_lat", "from_lng", "to_lat", "to_lng")))
    baskets_df = lines_df.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.sum("grams").alias("weight_g"),
        F.max(struct(km.alias("km"), "seller_id")).alias("farthest"),
    )
    return geocoded_df.join(baskets_df, "order_id", "left").select("*", "farthest.*")


def _with_seller_history(orders_df: DataFrame) -> DataFrame:
    """Add `seller_record`, a smoothed leave-one-out target encoding of the centred log actual-to-promised ratio."""
    log_ratio = _log_days("actual_delivery_days") - log1p("promised")
    ratios_df = orders_df.withColumn("used", when(col("is_history"), log_ratio))
    excess = col("used") - (ratios_df.agg(avg("used")).first()[0] or 0.0)
    seller_stats_df = ratios_df.groupBy("seller_id").agg(
        F.sum(excess).alias("excess"), count("used").alias("timed_orders")
    )
    # Exclude each training order from its own encoding to prevent target leakage.
    other_order_count = col("timed_orders") - isnotnull("used").cast("int")
    encoding = (col("excess") - coalesce(excess, lit(0.0))) / (
        other_order_count + PRIOR_ORDERS
    )
    return lookup(ratios_df, seller_stats_df, "seller_id").withColumn(
        "seller_record", coalesce(encoding, lit(0.0))
    )


def _fit_and_score(
    orders_df: DataFrame, label: Column, family: str, num_passes: int = 1
) -> DataFrame:
    """Fit `label` on past orders and return later ones with a `prediction`, a constant if the label does not vary.

    Each pass after the first down-weights large residuals (iteratively reweighted least squares), giving Huber loss.
    """
    prepared_df = orders_df.withColumns(
        {"label": label.cast("double"), "features": array_to_vector(col("features"))}
    )
    train_df = prepared_df.filter("is_history AND label IS NOT NULL")
    test_df = prepared_df.filter("NOT is_history")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", lit(min_label or 0.0))
    regression = GeneralizedLinearRegression(
        family=family, regParam=0.01, tol=1e-4, weightCol="weight"
    )
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    for _ in range(num_passes - 1):
        weight = HUBER_WIDTH / greatest(
            F.abs(col("label") - col("prediction")), lit(HUBER_WIDTH)
        )
        model = regression.fit(
            model.transform(train_df).withColumn("weight", weight).drop("prediction")
        )
    return model.transform(test_df)
