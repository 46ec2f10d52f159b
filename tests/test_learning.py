"""Tests for the ML models: holdout accuracy, data leakage, and behaviour on small or edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from hashlib import md5

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from ordermart.definitions import get_definition_sql, prepend_ctes
from ordermart.learning.delivery import delivery_days_model, late_delivery_model
from ordermart.learning.demand import category_demand_forecast
from ordermart.learning.recommendations import product_recommendations
from ordermart.learning.reviews import review_sentiment_model, review_topics
from ordermart.learning.zones import _refine_centroids, delivery_zones
from ordermart.models.mart import Mart
from ordermart.session import create_local_df
from ordermart.sources.schemas import BRONZE_SCHEMAS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_folder,
    make_mart,
    records,
    collect_sorted_rows,
)

REVIEW_COLUMNS = (
    "review_id order_id review_score review_comment_message review_creation_date"
)
UNAMBIGUOUS_ORDERS_SQL = """
    SELECT * FROM (SELECT DISTINCT * FROM stg_orders)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND order_purchase_at::DATE IN (SELECT date_day FROM dim_date)"""


@pytest.fixture(scope="module")
def large():
    return get_data_folder("sf0.1")


def run_query(folder, sql):
    return connect_duckdb(folder).execute(prepend_ctes(sql)).fetchall()


def area_under_curve(labels_and_scores):
    labeled = pd.DataFrame(
        [row for row in labels_and_scores if row[0] is not None],
        columns=["outcome", "score"],
    )
    positives = labeled.outcome.sum()
    concordant_pairs = (
        labeled.score.rank()[labeled.outcome == 1].sum()
        - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labeled) - positives))


def make_modified_mart(spark, folder, table, overrides):
    mart = Mart.over(spark, folder)
    return Mart.of(
        spark,
        {
            name: mart[name].withColumns(overrides) if name == table else mart[name]
            for name in BRONZE_SCHEMAS
        },
    )


def test_late_delivery_model_meets_auc_threshold(spark, large):
    scored = collect_sorted_rows(late_delivery_model(spark, large))
    expected_sql = f"""
        SELECT order_id, (order_delivered_customer_at > order_estimated_delivery_at)::INT
        FROM ({UNAMBIGUOUS_ORDERS_SQL}) WHERE order_purchase_at >= '2018-06-01'"""
    assert_same_rows([row[:2] for row in scored], run_query(large, expected_sql))
    assert all(0 <= probability <= 1 for _, _, probability in scored)
    assert area_under_curve(row[1:] for row in scored) >= 0.65


def test_delivery_days_model_beats_median_baseline(spark, large):
    median_sql = f"""
        SELECT median(date_sub('day', order_purchase_at, order_delivered_customer_at))
        FROM ({UNAMBIGUOUS_ORDERS_SQL}) WHERE order_purchase_at < '2018-06-01'"""
    ((median,),) = run_query(large, median_sql)
    scored = collect_sorted_rows(delivery_days_model(spark, large))
    labeled = [(days, predicted) for _, days, predicted in scored if days is not None]
    assert all(0 <= predicted < math.inf for _, _, predicted in scored)
    assert sum(abs(days - predicted) for days, predicted in labeled) <= 0.9 * sum(
        abs(days - median) for days, _ in labeled
    )


def test_post_checkout_columns_do_not_leak_into_predictions(spark, awkward):
    is_holdout = col("order_purchase_timestamp") >= "2018-06-02"
    outcome_columns = (
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    overrides = {
        name: when(is_holdout, "2019-09-09").otherwise(col(name))
        for name in outcome_columns
    }
    before = dict(
        collect_sorted_rows(
            late_delivery_model(spark, awkward), "order_id", "late_probability"
        )
    )
    modified_mart = make_modified_mart(spark, awkward, "raw_orders", overrides)
    after = dict(
        collect_sorted_rows(
            late_delivery_model(spark, modified_mart), "order_id", "late_probability"
        )
    )
    assert len(set(before.values())) > 10
    assert {order_id: after[order_id] for order_id in before} == pytest.approx(
        before, abs=1e-9
    )


def test_predictions_are_constant_without_training_data(spark):
    mart = make_mart(
        spark,
        raw_orders=records(
            "order_id customer_id order_purchase_timestamp", ("o", "c", "2018-07-01")
        ),
    )
    assert collect_sorted_rows(delivery_days_model(spark, mart)) == [("o", None, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sentiment_model_meets_auc_threshold(spark, scale):
    assert (
        area_under_curve(
            collect_sorted_rows(
                review_sentiment_model(spark, get_data_folder(scale)).drop("review_id")
            )
        )
        >= 0.85
    )


def test_sentiment_model_uses_full_text_and_ignores_case_and_holdout_scores(spark):
    # Synthetic review comments.
    training = [
        (f"h{n}", "o", 1 + 4 * (n % 2), "ótimo" if n % 2 else "péssimo", "2018-01-01")
        for n in range(20)
    ]
    texts = {
        "a": "péssimo",
        "b": "PESSIMO",
        "c": "x " * 20_000 + "péssimo",
        "d": "ótimo",
        "e": "",
        "f": None,
    }
    holdout = [
        (review_id, "o", 5 if review_id == "a" else 10, text, "2018-07-01")
        for review_id, text in texts.items()
    ]
    mart = make_mart(
        spark, raw_order_reviews=records(REVIEW_COLUMNS, *training, *holdout, *holdout)
    )
    scored = collect_sorted_rows(review_sentiment_model(spark, mart))
    probabilities = {review_id: probability for review_id, _, probability in scored}
    assert [row[:2] for row in scored] == [
        ("a", 0),
        ("b", None),
        ("c", None),
        ("d", None),
        ("e", None),
    ]
    assert (
        probabilities["a"]
        == probabilities["b"]
        == probabilities["c"]
        > probabilities["e"]
        > probabilities["d"]
    )


def test_sentiment_model_runs_in_session_with_observed_metrics(spark):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    # Synthetic review comments.
    training = [
        (f"h{n}", "o", 1 + 4 * (n % 2), "bom" if n % 2 else "ruim", "2018-01-01")
        for n in range(20)
    ]
    holdout = [("a", "o", 1, "ruim", "2018-07-01"), ("b", "o", 5, "bom", "2018-07-01")]
    mart = make_mart(
        spark, raw_order_reviews=records(REVIEW_COLUMNS, *training, *holdout)
    )
    (_, _, negative_review_prob), (_, _, positive_review_prob) = collect_sorted_rows(
        review_sentiment_model(spark, mart)
    )
    assert negative_review_prob > 0.5 > positive_review_prob


def test_review_topics_extract_complaint_terms(spark):
    # Synthetic review comments: two complaint terms, mixed with words that also appear in positive reviews.
    complaints = [(1, "o pedido veio quebrado")] * 6 + [
        (2, "o pedido veio atrasado. quebrado!")
    ] * 2
    comments = complaints + [(5, "o pedido veio")] * 9
    reviews = [
        (f"r{n}", "o", score, text, "2018-03-04")
        for n, (score, text) in enumerate(comments)
    ]
    mart = make_mart(spark, raw_order_reviews=records(REVIEW_COLUMNS, *reviews))
    assert collect_sorted_rows(review_topics(spark, mart)) == [
        (1, "quebrado", date(2018, 3, 1), 8, 8, 1.0),
        (2, "atrasado", date(2018, 3, 1), 2, 8, 0.25),
    ]


def test_recommendations_are_novel_personalized_and_meet_hit_rate_threshold(
    spark, large
):
    purchases_sql = "SELECT DISTINCT customer_pk, product_pk, order_purchase_date < '2018-06-01' FROM fct_order"
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    not_null_filter = "product_pk != md5('_null_') AND order_purchase_date NOTNULL"
    for customer, product, is_training in run_query(
        large, f"{purchases_sql} WHERE {not_null_filter}"
    ):
        (train_purchases if is_training else holdout_purchases)[customer].add(product)
    popular = [
        product
        for product, _ in Counter(
            p for products in train_purchases.values() for p in products
        ).most_common()
    ]
    rankings = defaultdict(list)
    for customer, rank, product, score in collect_sorted_rows(
        product_recommendations(spark, large)
    ):
        assert rank == len(rankings[customer]) + 1 and (
            rank == 1 or score <= rankings[customer][-1][1]
        )
        rankings[customer].append((product, score))
    recommended = {
        customer: {product for product, _ in entries}
        for customer, entries in rankings.items()
    }

    assert recommended.keys() == train_purchases.keys()
    assert all(
        len(recommended[customer] - train_purchases[customer]) == 5
        for customer in train_purchases
    )
    assert len(set().union(*recommended.values())) > 100
    returning = train_purchases.keys() & holdout_purchases.keys()
    hits = sum(
        bool(recommended[customer] & holdout_purchases[customer])
        for customer in returning
    )
    baseline_hits = sum(
        bool(
            holdout_purchases[customer]
            & set([p for p in popular if p not in train_purchases[customer]][:5])
        )
        for customer in returning
    )
    assert hits >= 0.8 * baseline_hits


def test_recommends_remaining_products_when_customer_bought_almost_all(
    spark, as_if_large
):
    baskets = {"reseller": range(40), "a": [*range(38, 42)], "all": range(42)}
    mart = make_mart(
        spark,
        raw_orders=[
            {
                "order_id": name,
                "customer_id": name,
                "order_purchase_timestamp": "2018-01-01",
            }
            for name in baskets
        ],
        raw_customers=[
            {"customer_id": name, "customer_unique_id": name} for name in baskets
        ],
        raw_order_items=[
            {
                "order_id": name,
                "order_item_id": n,
                "product_id": str(n),
                "price": "1",
                "freight_value": "1",
            }
            for name, products in baskets.items()
            for n in products
        ],
    )
    recommended = defaultdict(set)
    for customer, product in collect_sorted_rows(
        product_recommendations(spark, mart), "customer_pk", "product_pk"
    ):
        recommended[customer].add(product)

    def hash_key(natural_key):
        return md5(natural_key.encode()).hexdigest()

    assert recommended.keys() == {hash_key("reseller"), hash_key("a")}
    assert (
        recommended[hash_key("reseller")] == {hash_key("40"), hash_key("41")}
        and len(recommended[hash_key("a")]) == 5
    )


def test_forecast_beats_naive_last_week_baseline(spark, large):
    weekly_counts = {
        tuple(row[:2]): row[2]
        for row in run_query(
            large,
            "SELECT category, iso_week_start_date, count(*) FROM star_rows GROUP BY ALL",
        )
    }
    forecast = collect_sorted_rows(category_demand_forecast(spark, large))
    assert {category for category, *_ in forecast} == {
        category for category, week in weekly_counts if week and week < date(2018, 6, 4)
    }
    assert all(
        actual == weekly_counts.get((category, week), 0)
        for category, week, actual, _ in forecast
    )
    naive_error = sum(
        abs(actual - weekly_counts.get((category, date(2018, 5, 28)), 0))
        for category, _, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
        < naive_error
    )


def test_holdout_sales_do_not_leak_into_forecast(spark, awkward):
    overrides = {
        "order_id": when(
            col("order_purchase_timestamp") < "2018-06-05", col("order_id")
        )
    }
    columns = ("category", "iso_week_start_date", "forecast_items")
    without_holdout_df = category_demand_forecast(
        spark, make_modified_mart(spark, awkward, "raw_orders", overrides)
    )
    assert_same_rows(
        collect_sorted_rows(without_holdout_df, *columns),
        collect_sorted_rows(category_demand_forecast(spark, awkward), *columns),
    )


def test_zone_clusters_are_compact_and_converged(spark, large):
    zones = delivery_zones(spark, large).toPandas()
    coordinates = pd.DataFrame(
        connect_duckdb(large).execute(get_definition_sql("zip_centroids")).fetchall()
    ).set_index(0)
    zones["lat"], zones["lng"] = zones.zip_prefix.map(
        coordinates[2]
    ), zones.zip_prefix.map(coordinates[3])
    centroids = (
        zones[["zone_id", "centre_lat", "centre_lng"]]
        .drop_duplicates()
        .set_index("zone_id")
    )
    assert sorted(centroids.index) == list(range(1, 21))

    def weighted_mean(points):
        return tuple(
            points[["lat", "lng"]].mul(points.weight, axis=0).sum()
            / points.weight.sum()
        )

    def squared_distance(lat, lng):
        return (zones.lat - lat) ** 2 + (zones.lng - lng) ** 2

    assigned_sq_distance = squared_distance(zones.centre_lat, zones.centre_lng)
    for zone_id, centroid in centroids.iterrows():
        assert (assigned_sq_distance <= squared_distance(*centroid) + 1e-9).all()
        assert (
            math.dist(centroid, weighted_mean(zones[zones.zone_id == zone_id])) <= 0.05
        )
    assert (assigned_sq_distance * zones.weight).sum() <= 0.1 * (
        squared_distance(*weighted_mean(zones)) * zones.weight
    ).sum()


def test_one_zone_per_location_when_fewer_locations_than_zones(spark):
    locations = [
        ("1", "-10", "-40"),
        ("2", "-10", "-40"),
        ("3", "-20", "-50"),
        ("4", "x", "-50"),
    ]
    mart = make_mart(
        spark,
        raw_geolocation=records(
            "geolocation_zip_code_prefix geolocation_lat geolocation_lng", *locations
        ),
        raw_customers=[
            {
                "customer_id": "c",
                "customer_unique_id": "u",
                "customer_zip_code_prefix": prefix,
            }
            for prefix in "123345"
        ],
    )
    assert collect_sorted_rows(delivery_zones(spark, mart)) == [
        ("1", 1, 1, -10, -40),
        ("2", 1, 1, -10, -40),
        ("3", 2, 2, -20, -50),
    ]


def test_empty_cluster_is_reseeded(spark):
    prefixes_df = create_local_df(
        spark,
        [(1, 0.0, 0.0), (1, 0.0, 1.0), (5, 9.0, 9.0), (1, 30.0, 9.0)],
        "weight long, lat double, lng double",
    )
    assert sorted(
        _refine_centroids(prefixes_df, [(0.0, 0.0), (80.0, 80.0), (85.0, 85.0)], 3)
    ) == [(0, 0.5), (9, 9), (30, 9)]


def test_delivery_days_model_predicts_very_long_delivery_times(spark):
    def make_order(number, purchase_date):
        days = timedelta(150 + number % 40)
        return (
            f"o{number}",
            "c",
            str(purchase_date),
            str(purchase_date + days),
            str(purchase_date + days + timedelta(5)),
        )

    orders = [make_order(n, date(2017, 1, 1) + timedelta(n)) for n in range(400)] + [
        make_order(n, date(2018, 7, 1)) for n in range(400, 440)
    ]
    timestamp_columns = "order_purchase_timestamp order_delivered_customer_date order_estimated_delivery_date"
    columns = f"order_id customer_id {timestamp_columns}"
    scored = collect_sorted_rows(
        delivery_days_model(
            spark, make_mart(spark, raw_orders=records(columns, *orders))
        )
    )
    assert len(scored) == 40 and all(
        abs(predicted - days) < 6 for _, days, predicted in scored
    )


def test_forecast_tracks_exponential_growth(spark):
    monday = date(2018, 6, 4)
    weekly_sales = {
        str(monday + timedelta(weeks=week)): round(400 * 1.05**week)
        for week in range(-52, 8)
    }
    mart = make_mart(
        spark,
        raw_orders=records(
            "order_id customer_id order_purchase_timestamp",
            *((day, "c", day) for day in weekly_sales),
        ),
        raw_customers=records("customer_id customer_unique_id", ("c", "u")),
        raw_order_items=[
            {"order_id": day, "order_item_id": n, "price": "1", "freight_value": "1"}
            for day in weekly_sales
            for n in range(weekly_sales[day])
        ],
    )
    forecast = collect_sorted_rows(
        category_demand_forecast(spark, mart), "actual_items", "forecast_items"
    )
    assert len(forecast) == 8 and all(
        predicted == pytest.approx(actual, rel=0.02) for actual, predicted in forecast
    )
