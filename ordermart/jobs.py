"""Registry of jobs and streams by name. Jobs take a session and a source; streams take a session and input folders."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermart.learning import delivery as delivery_models
from ordermart.learning import demand, recommendations, reviews, zones
from ordermart.models import geography, orders, people
from ordermart.models import payments as allocation
from ordermart.plans import build, certify
from ordermart.quality import audits, comparisons, profiles, refinements, suite
from ordermart.reports import customers, delivery, distances, payments, sales
from ordermart.streaming import files, headers, lines, star

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        build.publish_dim_customers,
        build.publish_dim_products,
        build.publish_dim_sellers,
        build.publish_fct_order,
        build.publish_partitioned_fact,
        certify.certified_star,
        allocation.payment_allocation,
        geography.zip_centroids,
        orders.latest_review_per_order,
        orders.order_status_history,
        people.customer_address_history,
        people.customer_identity_clusters,
        suite.quality_report,
        suite.extended_quality_report,
        suite.lines_with_nulls,
        suite.lines_with_negative_amounts,
        suite.milestones_out_of_order,
        suite.repeated_keys,
        suite.orphan_lines,
        suite.unknown_statuses,
        audits.silver_reject_quarantine,
        audits.cast_failure_audit,
        audits.fact_loss_audit,
        audits.star_integrity_audit,
        audits.payment_reconciliation,
        comparisons.fact_diff,
        refinements.validate_coordinates,
        refinements.validate_review_score,
        refinements.validate_seller_state,
        refinements.standardize_payment_type,
        refinements.format_customer_geography,
        refinements.exact_measures,
        refinements.dedupe_silver,
        profiles.approx_bronze_profile,
        profiles.approx_hot_keys,
        sales.star_query,
        sales.sales_geography_rollup,
        sales.revenue_year_over_year,
        sales.category_rolling_revenue,
        sales.top_products_per_category,
        sales.products_bought_together,
        payments.payment_mix,
        customers.customer_segment_value,
        customers.customer_cohort_retention,
        customers.customer_rfm,
        customers.repeat_purchase_gaps,
        customers.approx_active_customers,
        delivery.delivery_sla_by_route,
        delivery.approx_delivery_percentiles,
        delivery.seller_scorecard,
        delivery.order_funnel,
        delivery.order_backlog_daily,
        delivery.review_score_by_lateness,
        distances.shipping_distance_bands,
        distances.seller_coverage,
        zones.delivery_zones,
        delivery_models.late_delivery_model,
        delivery_models.delivery_days_model,
        reviews.review_sentiment_model,
        reviews.review_topics,
        recommendations.product_recommendations,
        demand.category_demand_forecast,
    )
}

STREAMS: dict[str, Callable[..., DataFrame]] = {
    stream.__name__: stream
    for stream in (
        files.stream_ingest_files,
        star.stream_star,
        headers.stream_quality_monitor,
        headers.stream_order_state,
        headers.stream_status_counts,
        lines.stream_fct_order,
        lines.stream_daily_revenue,
        lines.stream_order_settlement,
    )
}
