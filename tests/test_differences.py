"""Tests for multiset table diffs, checked against a Counter-based reference implementation."""

import random
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ordermart.cli import main
from ordermart.definitions import get_definition_sql
from ordermart.incremental.orders import get_latest_updates
from ordermart.models import gold
from ordermart.models.gold import FACT_COLUMNS
from ordermart.models.mart import Mart
from ordermart.operators.differences import count_differences, diff_by_key
from ordermart.quality.comparisons import compare_tables, fact_diff
from ordermart.session import create_local_df
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_mart,
    sort_rows,
    records,
    collect_sorted_rows,
    count_scanned_rows,
)


def reference_differences(
    old_rows: list[tuple], new_rows: list[tuple], columns: list[str], num_keys: int
) -> list[tuple]:
    """Compute the expected diff in plain Python, using the first `num_keys` columns as the key."""
    diffs = []
    for key in {row[:num_keys] for row in old_rows + new_rows}:
        before, after = (
            Counter(row for row in rows if row[:num_keys] == key)
            for rows in (old_rows, new_rows)
        )
        if before != after:
            change_type = (
                "added" if not before else "removed" if not after else "changed"
            )
            changed_columns = [
                name
                for name, old_values, new_values in zip(
                    columns, zip(*before), zip(*after)
                )
                if set(old_values) != set(new_values)
            ]
            counts = (
                rows.total() for rows in (before, after, before - after, after - before)
            )
            diffs.append(
                (
                    *key,
                    change_type,
                    *counts,
                    ",".join(changed_columns) if change_type == "changed" else None,
                )
            )
    return sort_rows(diffs)


def test_diff_matches_reference_with_duplicates_nulls_and_hot_key(spark, as_if_large):
    rng = random.Random(5)

    def make_random_row() -> tuple:
        key = (
            (7, "x")
            if rng.random() < 0.33
            else (rng.choice([None, *range(150)]), rng.choice([None, "x"]))
        )
        text = rng.choice([None, "", "null", "a", "A", "a "])
        return *key, text, rng.choice([None, 0, 1]), rng.random() < 0.9

    old_rows = [make_random_row() for _ in range(600)] + [
        (-1, "x", "a", 0, True),
        (-1, "x", "A", 1, True),
        (-2, "x", "a", 0, True),
    ]
    new_rows = [row for row in old_rows[:600] if rng.random() < 0.9] + [
        make_random_row() for _ in range(60)
    ]
    new_rows += [
        (-1, "x", "a", 1, True),
        (-1, "x", "A", 0, True),
        *[(-2, "x", "a", 0, True)] * 2,
    ]
    columns = ["side", "a.b", "place", "column_0", "surplus"]
    schema = "a long, b string, c string, d long, e boolean"
    tables = [
        create_local_df(spark, rows, schema).toDF(*columns)
        for rows in (old_rows, new_rows)
    ]
    expected = reference_differences(old_rows, new_rows, columns, 2)
    assert collect_sorted_rows(diff_by_key(*tables, columns[:2])) == expected
    assert {row[2] for row in expected} == {"added", "removed", "changed"} and expected[
        0
    ][-1] == expected[1][-1] == ""
    assert collect_sorted_rows(count_differences(*tables)) == [
        (sum(row[5] for row in expected), sum(row[6] for row in expected))
    ]


def test_stored_tables_are_matched_by_column_name_and_compared_by_value(
    spark, tmp_path
):
    # Both timestamps have the same local time in the session time zone, because DST ended between them.
    spark.sql(
        "SELECT 1 AS k, 5 AS n, TIMESTAMP '2018-02-18 01:30:00Z' AS at"
    ).write.parquet(f"{tmp_path}/old")
    new_df = spark.sql(
        "SELECT TIMESTAMP '2018-02-18 02:30:00Z' AS at, array('x') AS tags, 5L AS n, 1L AS k"
    )
    new_df.createOrReplaceTempView("later")
    assert collect_sorted_rows(
        compare_tables(spark, f"{tmp_path}/old", "later", ["k"])
    ) == [(1, "changed", 1, 1, 1, 1, "at,tags")]
    assert main(["diff", "later", "later", "--key", "k"]) == 0
    with pytest.raises(ValueError, match="keys"):
        compare_tables(spark, "later", "later", ["typo"])


def test_fact_diff_matches_reference_after_order_updates(
    spark, awkward, awkward_sql, tmp_path
):
    actual = collect_sorted_rows(fact_diff(spark, awkward, str(tmp_path)))
    old_df, new_df = (
        spark.table(f"comparison.fct_order_{build}") for build in ("old", "new")
    )
    assert_matches_sql(old_df, awkward_sql, get_definition_sql("fct_order"))
    assert actual and actual == reference_differences(
        collect_sorted_rows(old_df), collect_sorted_rows(new_df), FACT_COLUMNS, 1
    )


def test_join_key_sketch_is_computed_once_for_both_builds(spark, tmp_path):
    order_items = records(
        "order_id order_item_id price freight_value",
        *((f"o{n}", 1, "1", "0") for n in range(1000)),
    )
    pq.write_table(
        make_arrow_table("raw_order_items", order_items), tmp_path / "lines.parquet"
    )
    mart = make_mart(
        spark,
        raw_orders=records(
            "order_id customer_id", ("o1", "c"), ("o1", "c"), (None, "c")
        ),
        raw_customers=records("customer_id customer_unique_id", ("c", "ana")),
        raw_order_updates=records(
            "update_id order_id customer_id",
            (1, "o1", "c"),
            (2, "o2", "c"),
            (3, None, "c"),
        ),
    ).using(raw_order_items=spark.read.parquet(f"{tmp_path}/lines.parquet"))
    actual = []
    rows_scanned = count_scanned_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(fact_diff(spark, mart).drop("order_item_pk"))
        ),
    )
    assert actual == [("added", 0, 1, 0, 1, None), ("changed", 2, 1, 1, 0, "")]
    # One scan for the sketch, plus one for each build.
    assert rows_scanned // len(order_items) == 3


def test_both_builds_salt_hot_keys_and_preserve_edge_case_rows(spark, awkward):
    with patch.object(
        gold, "salted_lookup", wraps=gold.salted_lookup
    ) as salted_lookup_spy:
        fact_diff(spark, awkward)
    old_hot_keys, new_hot_keys = (
        call.kwargs["hot"] for call in salted_lookup_spy.call_args_list
    )
    assert old_hot_keys == new_hot_keys != []

    mart = Mart.over(spark, awkward)
    latest_df = get_latest_updates(mart["stg_order_updates"]).select(
        *mart["stg_orders"].columns
    )
    rebuilt_mart = mart.using(
        stg_orders=mart["stg_orders"]
        .join(latest_df, "order_id", "left_anti")
        .union(latest_df)
    )
    assert collect_sorted_rows(
        spark.table("comparison.fct_order_new")
    ) == collect_sorted_rows(rebuilt_mart["fct_order"])
