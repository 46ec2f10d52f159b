"""Tests that key lookups return the same rows as a full scan, at a cost roughly independent of table size."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ordermart.cli import main
from ordermart.definitions import get_definition_sql
from ordermart.models.mart import Mart
from ordermart.reports.tracing import write_tracing_tables, trace_orders
from ordermart.session import create_local_df
from ordermart.sources.batches import KeyedLog, KeyedTable
from ordermart.sources.clustered import MAX_PUSHDOWN_KEYS, Keys, write_clustered
from ordermart.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    measure_shuffle_bytes,
    make_synthetic_mart,
    make_mart,
    sort_rows,
    records,
    collect_sorted_rows,
)


def keys(spark, values, key_type="long"):
    return Keys.of("k", [create_local_df(spark, zip(values), f"k {key_type}")])


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "k long, v long")


def count_scanned_rows(df) -> int:
    """Execute `df` and return the number of rows in the Parquet pages it read."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_key_lookup_scans_similar_row_count_on_10x_larger_table(spark, tmp_path):
    lookup_keys = keys(spark, range(7, 300_000, 3000))
    scanned_counts = []
    for size in (300_000, 3_000_000):
        table = KeyedTable(
            spark, str(tmp_path / str(size)), ["k"], rows_per_bucket=100_000
        )
        table.start(spark.range(size).selectExpr("id AS k", "-id AS v"))
        assert collect_sorted_rows(table.fetch(lookup_keys)) == [
            (key, -key) for key in range(7, 300_000, 3000)
        ]
        scanned_counts.append(count_scanned_rows(table.fetch(lookup_keys)))
    assert (
        scanned_counts[1] < 1.5 * scanned_counts[0]
        and scanned_counts[1] < 3_000_000 / 10
    )


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id > 9 THEN id END AS k", "id AS v"
    )
    folder = str(tmp_path / "table")
    all_rows = collect_sorted_rows(df)
    write_clustered(df, folder, "k", rows_per_bucket=150)
    for values in (
        [],
        [5, 5, None],
        [10, 11, -1],
        range(MAX_PUSHDOWN_KEYS),
        [None, *range(MAX_PUSHDOWN_KEYS + 1)],
    ):
        matched_df = keys(spark, values, "int").read(folder)
        assert collect_sorted_rows(matched_df) == [
            row for row in all_rows if row[0] in values
        ]
        assert len({Path(file).parent for file in matched_df.inputFiles()}) <= len(
            set(values)
        )
    # Simulate a crash after the data is committed but before the layout file is written.
    Path(folder, "_layout.json").unlink()
    assert collect_sorted_rows(keys(spark, [10]).read(folder)) == [(10, 10)]
    with pytest.raises(TypeError):
        keys(spark, [1.0], "double")


def test_keyed_table_fetch_and_view_return_current_rows_across_snapshots(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path / "table"), ["k"], compact_after=2, rows_per_bucket=1
    )
    log = KeyedLog(
        spark, str(tmp_path / "log"), ["k"], compact_after=1, rows_per_bucket=2
    )
    table_rows, log_rows = [(1, 0), (1, 0), (2, 0), (3, 0), (None, 0)], []
    table.start(make_key_value_df(spark, *table_rows))
    lookup_keys = keys(spark, [1, 2, None, 9])
    warehouse = Warehouse.at(spark, str(tmp_path))
    for batch_id, (rows, deleted_key) in enumerate(
        [([(1, 1), (None, 1)], 2), ([(2, 2), (2, 3)], 1), ([(4, 4)], None)]
    ):
        table.replace(
            batch_id,
            make_key_value_df(spark, *rows),
            cleared=make_key_value_df(spark, (deleted_key, 0)),
        )
        log.append(batch_id, make_key_value_df(spark, *rows))
        table_rows = [
            row for row in table_rows if row[0] not in (deleted_key, *dict(rows))
        ] + rows
        log_rows += rows
        assert collect_sorted_rows(
            warehouse.publish_view(table.view_query(), "shown")
        ) == sort_rows(table_rows)
        for store, expected in ((table, table_rows), (log, log_rows)):
            assert collect_sorted_rows(store.fetch(lookup_keys)) == sort_rows(
                row for row in expected if row[0] in lookup_keys.listed
            )


def test_trace_of_updated_orders_matches_sql_definition(
    spark, awkward, awkward_sql, tmp_path
):
    write_tracing_tables(spark, awkward, str(tmp_path), rows_per_bucket=300)
    trace = trace_orders(
        spark, str(tmp_path), Mart.over(spark, awkward)["raw_order_updates"]
    )
    assert_matches_sql(
        trace.summary(), awkward_sql, get_definition_sql("traced_orders")
    )


def test_trace_returns_padded_blank_and_rejected_rows_unchanged(
    spark, tmp_path, capsys
):
    items = records(
        "order_id price freight_value",
        ("o1\t", "-2", None),
        ("o1", "5", "1"),
        (" ", "1", "1"),
    )
    write_tracing_tables(
        spark, make_mart(spark, raw_order_items=[*items, {}]), str(tmp_path)
    )
    order_ids_df = create_local_df(
        spark, zip([" o1", "o1", "", None, "unknown"]), "order_id string"
    )
    trace = trace_orders(
        spark, str(tmp_path), order_ids_df.withColumn("source", lit("clash"))
    )
    assert collect_sorted_rows(trace.rows["raw_order_items"], "order_id", "price") == [
        (" ", 1),
        ("o1", 5),
        ("o1\t", -2),
    ]
    assert collect_sorted_rows(trace.summary(), "order_id", "item_rows", "billed") == [
        ("", 1, 2),
        ("o1", 2, 4),
        ("unknown", 0, 0),
    ]
    assert (
        main(["trace", "o1", "--target", str(tmp_path)]) == 0
        and "-2.00" in capsys.readouterr().out
    )


def test_write_tracing_tables_shuffles_raw_tables_once_and_fact_only_for_joins(
    spark, as_if_large, tmp_path
):
    mart = make_synthetic_mart(spark, 20_000)
    raw_dfs = [
        mart[f"raw_{name}"]
        for name in ("orders", "order_items", "order_payments", "order_reviews")
    ]
    baseline_dfs = [mart["fct_order"], *(df.repartition("order_id") for df in raw_dfs)]
    baseline_bytes = sum(
        measure_shuffle_bytes(spark, df.collect) for df in baseline_dfs
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: write_tracing_tables(spark, mart, str(tmp_path), 2000)
        )
        < 1.2 * baseline_bytes
    )
    summary = trace_orders(
        spark, str(tmp_path), mart["raw_orders"].filter("order_id LIKE '0%'")
    ).summary()
    assert set(
        collect_sorted_rows(summary, "header_rows", "item_rows", "fact_rows")
    ) == {(1, 1, 1)}
