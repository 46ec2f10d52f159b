"""Test that keyed tables avoid unnecessary shuffles while still returning exact results."""

from pathlib import Path

from ordermart.models.gold import get_fact_join_keys
from ordermart.sources.batches import KeyedTable
from ordermart.sources.clustered import Keys, split_by_bloom_filter, write_clustered
from tests.support import (
    measure_shuffle_bytes,
    make_synthetic_mart,
    sort_rows,
    collect_sorted_rows,
)


def force_evaluation(df):
    df.write.format("noop").mode("overwrite").save()


def test_fact_table_write_joins_once_without_extra_shuffle(
    spark, as_if_large, tmp_path
):
    mart = make_synthetic_mart(spark, 20_000)
    table = KeyedTable(spark, str(tmp_path), ["order_id"], rows_per_bucket=2000)
    fact_df = mart["fct_order"]
    join_keys = get_fact_join_keys(
        mart["stg_order_items"], mart["stg_orders"], mart["stg_customers"]
    )
    join_shuffle_bytes = measure_shuffle_bytes(spark, lambda: force_evaluation(fact_df))
    assert (
        measure_shuffle_bytes(spark, lambda: table.start(fact_df, join_keys))
        < 1.1 * join_shuffle_bytes
    )
    assert len(table.current().inputFiles()) == 14
    subset_df = fact_df.filter("order_id LIKE '00%'")
    assert (
        collect_sorted_rows(table.fetch(Keys.of("order_id", [subset_df])))
        == collect_sorted_rows(subset_df)
        != []
    )


def test_clustered_read_returns_all_joined_rows_for_hot_key(
    spark, as_if_large, tmp_path
):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS k", "id AS v"
    )
    write_clustered(df, str(tmp_path / "table"), "k", 1000, [df.select("k")])
    assert len(list(Path(tmp_path, "table").glob("_bucket=*"))) == 3
    assert (
        Keys.of("k", [df.filter("v < 2")]).read(str(tmp_path / "table")).count() == 1501
    )


def test_unchanged_and_unrequested_rows_are_not_shuffled(spark, as_if_large, tmp_path):
    df = spark.range(20_000).selectExpr(
        "if(id = 0, NULL, md5(string(id))) AS k", "sha2(string(id), 512) AS v", "id"
    )
    table = KeyedTable(spark, str(tmp_path), ["k"], rows_per_bucket=5000)
    changed_df = df.filter("id < 300")
    table.start(df)
    table.replace(
        0,
        changed_df.filter("id % 2 = 1").selectExpr("k", "'new' AS v", "id"),
        cleared=changed_df,
    )
    expected = [
        (k, "new" if n < 300 else v, n)
        for k, v, n in collect_sorted_rows(df)
        if n >= 300 or n % 2
    ]
    lookup_keys = Keys.of("k", [df.filter("id < 600")])
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: force_evaluation(df.repartition("k"))
    )
    for result_df, expected_rows in (
        (table.current(), expected),
        (table.fetch(lookup_keys), [row for row in expected if row[2] < 600]),
    ):
        assert collect_sorted_rows(result_df) == sort_rows(expected_rows)
        assert (
            measure_shuffle_bytes(spark, lambda: force_evaluation(result_df))
            < full_shuffle_bytes / 4
        )


def test_heavily_loaded_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(400_000).selectExpr("if(id = 0, NULL, id) AS k")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("k IS NULL OR k % 2 = 0").selectExpr("int(k) AS k"), "k"
    )
    assert unmatched_df.filter("k IS NULL OR k % 2 = 0").isEmpty()
    assert 200_000 <= candidates_df.count() == 400_000 - unmatched_df.count() < 210_000
