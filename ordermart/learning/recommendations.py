"""Item-to-item product recommendations for each customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, md5, struct

from ordermart.functions.labels import NULL_KEY_PART
from ordermart.models.domain import TRAINING_CUTOFF
from ordermart.models.mart import MartSource, open_mart
from ordermart.operators.joins import lookup
from ordermart.operators.ordering import Ordered
from ordermart.operators.rows import top_n_per_key
from ordermart.session import union_all
from ordermart.storage import materialize

# Shrinkage term: pair strength is count / (product's buyers + PRIOR_BUYERS), so a single co-occurrence stays weak.
PRIOR_BUYERS = 50


def product_recommendations(
    spark: SparkSession,
    source: MartSource,
    cutoff: date = TRAINING_CUTOFF,
    per_buyer: int = 5,
) -> DataFrame:
    """Return the top `per_buyer` products not yet purchased by each customer who bought before `cutoff`.

    This is an item-to-item nearest-neighbour model. Two products form a pair when a customer bought them
    consecutively, which gives one pair per purchase even for a reseller, and all pairs are kept. A product's score for
    a customer is its share of all purchases plus its highest pair strength from a product they have purchased. Every
    product has a score, and the result is the exact top N over all of them.
    """
    fact_df = open_mart(spark, source)["fct_order"]
    train_df = fact_df.filter(
        (col("order_purchase_date") < cutoff)
        & (col("product_pk") != md5(lit(NULL_KEY_PART)))
    )
    purchases_df = materialize(
        train_df.groupBy("customer_pk", "product_pk").agg(
            F.min("order_purchase_at").alias("first_at")
        )
    )

    # From here on, products are identified by `place`, their rank by number of buyers.
    popularity_df = (
        purchases_df.groupBy("product_pk")
        .agg(count("*").alias("buyers"))
        .withColumn("fewer", -col("buyers"))
    )
    ranking_df = materialize(
        Ordered.of(popularity_df, [], ["fewer", "product_pk"])
        .numbered("place")
        .rows.drop("fewer")
    )
    ranked_purchases_df = lookup(purchases_df, ranking_df, "product_pk", "inner").drop(
        "product_pk"
    )
    histories = Ordered.of(ranked_purchases_df, ["customer_pk"], ["first_at", "place"])
    owned_df = histories.rows.select("customer_pk", "place")

    num_purchases = max(purchases_df.count(), 1)
    neighbors_df = _prune_candidate_pairs(
        owned_df, _rank_product_pairs(histories, num_purchases), per_buyer
    )
    # The best unpaired products are the most popular unpurchased ones. Each ranks at the top or just below a purchase.
    fallback_ranks = expr(
        f"explode(concat(sequence(1L, {per_buyer}), sequence(place + 1, place + {per_buyer}))) AS place"
    )
    candidates_df = union_all(
        (
            neighbors_df.selectExpr(
                "customer_pk", "other AS place", "strength", "false AS is_owned"
            ),
            owned_df.select("customer_pk", fallback_ranks).selectExpr(
                "*", "0D AS strength", "false AS is_owned"
            ),
            owned_df.selectExpr("*", "0D AS strength", "true AS is_owned"),
        )
    )
    deduplicated_df = candidates_df.groupBy("customer_pk", "place").agg(
        F.max("strength").alias("strength"), F.max("is_owned").alias("is_owned")
    )
    eligible_df = lookup(
        deduplicated_df.filter("NOT is_owned"), ranking_df, "place", "inner"
    )
    scored_df = eligible_df.withColumn(
        "score", F.round(col("strength") + col("buyers") / num_purchases, 12)
    )
    top_df = top_n_per_key(
        scored_df, ["customer_pk"], [desc("score"), "place"], per_buyer, "product_rank"
    )
    return top_df.select("customer_pk", "product_rank", "product_pk", "score")


def _rank_product_pairs(histories: Ordered, num_purchases: int) -> DataFrame:
    """Return consecutive-purchase pairs in both directions: `place`, `other`, `strength` and `rank` by final score."""
    transitions_df = histories.previous(
        "before", struct("place", "buyers")
    ).rows.dropna(subset="before")
    symmetric_df = transitions_df.selectExpr(
        "stack(2, struct(place, buyers), before, before, struct(place, buyers)) AS (own, to)"
    )
    pair_counts_df = symmetric_df.groupBy("own", "to").count()
    strength = col("count") / (col("own.buyers") + PRIOR_BUYERS)
    negated_score = -F.round(strength + col("to.buyers") / num_purchases, 12)
    pairs_df = pair_counts_df.select(
        "own.place",
        col("to.place").alias("other"),
        strength.alias("strength"),
        negated_score.alias("worse"),
    )
    return materialize(
        Ordered.of(pairs_df, ["place"], ["worse", "other"])
        .numbered("rank")
        .rows.drop("worse")
    )


def _prune_candidate_pairs(
    owned_df: DataFrame, pairs_df: DataFrame, per_buyer: int
) -> DataFrame:
    """Keep the pairs that can reach a customer's top N: per purchased product, `per_buyer` plus their product count."""
    basket_sizes_df = owned_df.groupBy("customer_pk").agg(count("*").alias("basket"))
    degrees_df = pairs_df.groupBy("place").agg(count("*").alias("degree"))
    with_counts_df = lookup(
        lookup(owned_df, basket_sizes_df, "customer_pk", "inner"),
        degrees_df,
        "place",
        "inner",
    )
    candidate_ranks_df = with_counts_df.withColumn(
        "rank", expr(f"explode(sequence(1L, least(basket + {per_buyer}, degree)))")
    )
    return lookup(candidate_ranks_df, pairs_df, ["place", "rank"], "inner")
