"""Co-occurrence counts for item pairs that appear together in more than one basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ordermart.operators.joins import lookup
from ordermart.storage import materialize


def find_cooccurring_pairs(basket_items: DataFrame, block_size: int = 500) -> DataFrame:
    """Return item pairs that co-occur in at least two baskets, given distinct, non-null (`basket`, `item`) rows.

    The result has `item_a` < `item_b`, the co-occurrence count `together`, and the per-item basket counts `baskets_a`
    and `baskets_b`.

    To avoid a full self-join, each item is excluded from its largest basket (the `home` column). Among the baskets
    that two items share, only the largest can be excluded for either item, so a repeated pair is still generated from
    another basket, and one extra join restores the missing count. A single huge basket therefore yields no candidates,
    and an item bought only once is never paired. The remaining items of a large basket are hashed into blocks of about
    `block_size` items, and each pair of blocks has its own join key.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_size = materialize(lookup(basket_items, basket_sizes, "basket", "inner"))
    stats = with_size.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("home")
    )
    pruned = lookup(with_size.filter("size > 1"), stats, "item", "inner").filter(
        "basket != home.basket"
    )
    pruned = pruned.withColumn("blocks", ceil(col("size") / block_size))

    def build_side(suffix: str, other_suffix: str) -> DataFrame:
        return pruned.select(
            "basket",
            pmod(xxhash64("item"), col("blocks")).alias(f"block_{suffix}"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"block_{other_suffix}"),
            *(
                col(column).alias(f"{column}_{suffix}")
                for column in ("item", "baskets", "home")
            ),
        )

    pairs = (
        build_side("a", "b")
        .join(build_side("b", "a"), ["basket", "block_a", "block_b"])
        .filter("item_a < item_b")
    )
    candidates = pairs.groupBy(
        "item_a", "item_b", "baskets_a", "baskets_b", "home_a", "home_b"
    ).count()

    # Only the smaller `home` basket needs checking: if the larger one held both items, it would be `home` for both.
    probes = candidates.withColumns(
        {
            "basket": least("home_a", "home_b")["basket"],
            "item": expr("if(home_a <= home_b, item_b, item_a)"),
        }
    )
    joined = probes.join(
        with_size.select("basket", "item", lit(1).alias("at_home")),
        ["basket", "item"],
        "left",
    )
    pair_counts = joined.withColumn(
        "together", col("count") + coalesce("at_home", lit(0))
    )
    return pair_counts.filter("together > 1").select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b"
    )
