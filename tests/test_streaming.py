"""Streaming job tests with out-of-order micro-batches and a simulated crash between writing and committing a batch."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.definitions import get_definition_sql, prepend_ctes
from ordermart.models.mart import Mart
from ordermart.models.silver import stg_orders
from ordermart.sources.batches import BatchLog
from ordermart.sources.exports import MANIFEST
from ordermart.streaming.files import stream_ingest_files
from ordermart.streaming.headers import (
    count_daily_defects,
    stream_order_state,
    stream_quality_monitor,
    stream_status_counts,
)
from ordermart.streaming.lines import (
    stream_daily_revenue,
    stream_fct_order,
    stream_order_settlement,
)
from ordermart.streaming.running import StreamConfig
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    measure_shuffle_bytes,
    delete_last_commit,
    write_landing_file,
    make_synthetic_mart,
    records,
    collect_sorted_rows,
    write_files,
)

STREAM_CONFIG = StreamConfig(max_files_per_batch=1, state_partitions=2)


@pytest.fixture
def replay(spark, awkward, tmp_path):
    def run(job, table_names, *static_inputs):
        batches = {}
        for name in table_names:
            table = pq.read_table(f"{awkward}/{name}.parquet")
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            batches[name] = [
                table.take(pa.array(shuffled_indices[batch_index::3]))
                for batch_index in range(3)
            ]
        job_args = [
            spark,
            *(str(tmp_path / name) for name in table_names),
            *static_inputs,
            str(tmp_path / "target"),
            STREAM_CONFIG,
        ]
        for name in table_names:
            write_landing_file(tmp_path / name, batches[name][0])
        job(*job_args)
        delete_last_commit(tmp_path / "target")
        for name in table_names:
            write_landing_file(tmp_path / name, batches[name][1])
            write_landing_file(tmp_path / name, batches[name][2])
        return job(*job_args)

    return run


def test_streaming_fact_matches_batch_fact(replay, awkward, awkward_sql):
    assert_matches_sql(
        replay(stream_fct_order, ["raw_order_items"], awkward),
        awkward_sql,
        get_definition_sql("fct_order"),
    )


def test_daily_revenue(replay, awkward, awkward_sql):
    expected_sql = """
        SELECT order_purchase_date, customer_region, count(*) AS items, sum(item_price)::DECIMAL(28, 2) AS revenue,
            sum(item_freight_value)::DECIMAL(28, 2) AS freight, sum(is_delivery_delayed)::BIGINT AS late_items
        FROM star_rows GROUP BY ALL"""
    assert_matches_sql(
        replay(stream_daily_revenue, ["raw_order_items"], awkward),
        awkward_sql,
        prepend_ctes(expected_sql),
    )


def test_order_settlement(replay, awkward_sql):
    expected_sql = """
        SELECT *, least(items, payments) > 0 AND items_total - paid_total <= 0.01 AS is_settled FROM order_balances"""
    balances_df = replay(
        stream_order_settlement, ["raw_order_items", "raw_order_payments"]
    )
    assert_matches_sql(balances_df, awkward_sql, prepend_ctes(expected_sql))


def test_order_state(replay, awkward_sql):
    expected_sql = """
        SELECT order_id,
            last(COLUMNS(['update_id', 'exported_at']) ORDER BY exported_at, update_id),
            last(order_status ORDER BY exported_at, update_id) AS order_status,
            last(order_delivered_customer_at ORDER BY exported_at, update_id) AS order_delivered_customer_at,
            min(exported_at) FILTER (order_estimated_delivery_at < ifnull(order_delivered_customer_at, exported_at))
                AS first_overdue_at
        FROM stg_order_updates GROUP BY order_id"""
    assert_matches_sql(
        replay(stream_order_state, ["raw_order_updates"]),
        awkward_sql,
        prepend_ctes(expected_sql),
    )


def test_status_counts_deduplicate_redelivered_updates(replay, awkward_sql):
    expected_sql = """
        SELECT exported_at::DATE AS export_date, order_status, count(DISTINCT update_id) AS updates
        FROM stg_order_updates GROUP BY ALL"""
    assert_matches_sql(
        replay(stream_status_counts, ["raw_order_updates"]),
        awkward_sql,
        prepend_ctes(expected_sql),
    )


def test_quality_monitor_routes_each_row_to_silver_or_quarantine(
    spark, replay, awkward, tmp_path
):
    counts_df = replay(stream_quality_monitor, ["raw_orders"])
    raw_df = Mart.over(spark, awkward)["raw_orders"]
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        count_daily_defects(raw_df)
    )
    for layer, expected_df in (
        ("silver", stg_orders(raw_df)),
        ("quarantine", stg_orders.rejected(raw_df)),
    ):
        batch_log = BatchLog(
            spark, str(tmp_path / "target" / layer / "streamed_orders")
        )
        assert collect_sorted_rows(batch_log.read()) == collect_sorted_rows(expected_df)


def test_defect_counts_exclude_quarantined_rows(spark, tmp_path):
    orders = records(
        "order_id customer_id order_purchase_timestamp order_approved_at",
        ("o1", "c1", "2018-01-01 23:30:00", None),
        ("o2\t", "c2", "2018-01-01", "n/a"),
        (" o3", None, "2018-01-01", "n/a"),
        ("o4", "c4", "", None),
    )
    write_landing_file(tmp_path / "orders", make_arrow_table("raw_orders", orders))
    counts_df = stream_quality_monitor(
        spark, str(tmp_path / "orders"), str(tmp_path / "target"), STREAM_CONFIG
    )
    assert collect_sorted_rows(counts_df) == [
        (at("2018-01-01").date(), 3, 1, 1, 1),
        (None, 1, 0, 0, 1),
    ]


def test_stream_without_input_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "updates").mkdir()
    assert stream_order_state(
        spark, str(tmp_path / "updates"), str(tmp_path / "target"), STREAM_CONFIG
    ).isEmpty()


def test_each_file_is_loaded_or_rejected_exactly_once(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    target_dir = tmp_path / "target"

    def ingest(files):
        return stream_ingest_files(
            spark,
            write_files(exports_dir, files),
            str(target_dir),
            StreamConfig(),
            MANIFEST[:3],
        )

    # Synthetic exports, some of them intentionally malformed.
    ingest(
        {
            "2/orders.csv": 'order_id\n"o\n1"\no2\na,b\n',
            "2/notes.txt": "x\n",
            "1/order_items.csv": "price\nx\ny\n1\n",
        }
    )
    delete_last_commit(target_dir)
    summary_df = ingest(
        {
            "1/orders.csv": "order_id\no2\n",
            "3/orders.csv": "order_id\n",
            "2/order_items.csv": "price\n1\n",
        }
    )
    assert collect_sorted_rows(summary_df) == [
        ("raw_order_items", 1, 1, 1, 2),
        ("raw_order_payments", 0, 0, 0, 0),
        ("raw_orders", 3, 0, 3, 1),
    ]
    file_log_df = BatchLog(spark, str(target_dir / "bronze/file_log")).read()
    assert collect_sorted_rows(
        file_log_df.filter("NOT is_loaded"), "drop_id", "table_name"
    ) == [(1, "raw_order_items")]


def test_stream_ingests_same_drops_as_batch_load(spark, tmp_path):
    files = {
        f"{drop_dir}/orders.csv": "order_id\no\n"
        for drop_dir in ("-1", "2", "3rd", "notes")
    }
    summary_df = stream_ingest_files(
        spark,
        write_files(tmp_path / "exports", files),
        str(tmp_path / "target"),
        manifest=MANIFEST[:1],
    )
    assert collect_sorted_rows(summary_df, "files_loaded", "rows_loaded") == [(2, 2)]


def test_streaming_fact_has_bounded_shuffle_overhead_over_batch(
    spark, as_if_large, tmp_path
):
    mart = make_synthetic_mart(spark, 20_000)
    landing_path = str(tmp_path / "lines")
    stream_results = []
    mart["raw_order_items"].write.parquet(landing_path)
    batch_shuffle_bytes = measure_shuffle_bytes(spark, mart["fct_order"].collect)

    def run_stream():
        stream_results.append(
            stream_fct_order(
                spark,
                landing_path,
                mart,
                str(tmp_path / "target"),
                rows_per_bucket=2000,
            )
        )

    assert measure_shuffle_bytes(spark, run_stream) < 1.6 * batch_shuffle_bytes
    assert collect_sorted_rows(stream_results[0]) == collect_sorted_rows(
        mart["fct_order"]
    )
