"""Tests for how ingestion cost scales with the number of drops and columns, using synthetic exports."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ordermart.session import create_local_df
from ordermart.sources.bronze import read_bronze
from ordermart.sources.csv import CsvLayout, text_fields_array
from ordermart.sources.exports import (
    MANIFEST,
    ManifestEntry,
    stage_records,
    get_staged_rows,
    manifest_glob,
    get_loaded_rows,
    read_files,
)
from ordermart.storage import listing_in_bulk, materialize
from tests.support import collect_sorted_rows, count_scanned_rows, settings, write_files

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def measure_max_stage_tasks(spark, job) -> tuple[object, int]:
    """Run `job` and return its result with the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.fixture
def drops(spark) -> range:
    return range(40 + 2 * spark.sparkContext.defaultParallelism)


def test_export_listing_avoids_one_task_per_drop(spark, drops, tmp_path):
    exports = write_files(
        tmp_path / "exports",
        {f"{drop_id}/sellers.csv": f"seller_id\ns{drop_id}\n" for drop_id in drops},
    )
    files, max_tasks = measure_max_stage_tasks(
        spark, lambda: read_files(spark, exports, "sellers.csv")
    )
    assert max_tasks < len(drops)
    assert sorted(collect_sorted_rows(files.records, "folder", "text")) == sorted(
        (str(drop_id), f"s{drop_id}") for drop_id in drops
    )


def test_bronze_listing_avoids_one_task_per_drop(spark, drops, tmp_path):
    for drop_id in drops:
        (folder := tmp_path / f"raw_sellers/drop_id={drop_id}").mkdir(parents=True)
        pq.write_table(
            pa.table({"seller_id": [f"s{drop_id}"]}), folder / "rows.parquet"
        )
    sellers_df, max_tasks = measure_max_stage_tasks(
        spark, lambda: read_bronze(spark, str(tmp_path), "raw_sellers")
    )
    assert max_tasks <= spark.sparkContext.defaultParallelism
    assert sorted(collect_sorted_rows(sellers_df, "seller_id")) == sorted(
        (f"s{drop_id}",) for drop_id in drops
    )


def test_listing_in_bulk_preserves_session_config(spark):
    with pytest.raises(OSError, match="made-up"), listing_in_bulk(spark):
        raise OSError("made-up failure")
    assert spark.conf.get(LISTING_PARALLELISM_KEY, None) is None
    with settings(spark, {LISTING_PARALLELISM_KEY: "77"}):
        with listing_in_bulk(spark):
            assert spark.conf.get(LISTING_PARALLELISM_KEY) == "77"
        assert spark.conf.get(LISTING_PARALLELISM_KEY) == "77"


def test_staged_scan_prunes_unused_fields(spark, tmp_path):
    exports = write_files(
        tmp_path / "exports",
        {"1/orders.csv": "order_status,customer_id,order_id\nshipped,c1,o1\n"},
    )
    staged_df = stage_records(
        read_files(spark, exports, manifest_glob(MANIFEST)),
        MANIFEST,
        str(tmp_path / "work"),
    )
    customer_ids_df = get_staged_rows(staged_df, MANIFEST[0]).select("customer_id")
    scan = customer_ids_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "texts:struct<field_1:string>" in scan.requiredSchema().catalogString()
    assert collect_sorted_rows(customer_ids_df) == [("c1",)]


def test_reading_loaded_rows_does_not_rescan_loaded_file_list(spark, tmp_path):
    files = {
        f"{drop_id}/orders.csv": "order_id,customer_id\no1,c1\no1,c1\n,c2\n"
        for drop_id in (-1, 2, 2**40)
    }
    exports = write_files(
        tmp_path / "exports", files | {"2/order_items.csv": "order_id\no1\n"}
    )
    staged_df = stage_records(
        read_files(spark, exports, manifest_glob(MANIFEST)),
        MANIFEST,
        str(tmp_path / "work"),
    )
    loaded_files = [
        *((drop_id, "raw_orders") for drop_id in (-1, -1, None, 5, 2**40)),
        (2, None),
    ]
    loaded_files_df = materialize(
        create_local_df(spark, loaded_files, "drop_id long, table_name string")
    )
    orders_df, items_df = (
        get_loaded_rows(staged_df, entry, loaded_files_df) for entry in MANIFEST[:2]
    )
    assert collect_sorted_rows(orders_df, "drop_id", "order_id") == [
        (drop_id, key) for drop_id in (-1, 2**40) for key in ("o1", "o1", None)
    ]
    assert collect_sorted_rows(items_df) == []
    assert (
        count_scanned_rows(spark, orders_df.collect)
        <= get_staged_rows(staged_df, MANIFEST[0]).count()
    )


def test_wide_and_narrow_files_are_staged_together(spark, tmp_path):
    names = [f"c{i}" for i in range(30)]
    values = [None if i in (3, 20) else i for i in range(30)]
    lines = (
        ",".join("" if value is None else str(value) for value in reversed(row))
        for row in (names, values)
    )
    exports = write_files(
        tmp_path / "exports",
        {"1/wide.csv": "\n".join(lines), "1/narrow.csv": "b,a\n2,1\n"},
    )
    wide, narrow = manifest = [
        ManifestEntry(
            table,
            f"{table}.csv",
            CsvLayout(
                StructType.fromDDL(", ".join(f"{name} long" for name in columns))
            ),
        )
        for table, columns in (("wide", names), ("narrow", "ab"))
    ]
    staged_df = stage_records(
        read_files(spark, exports, "*.csv"), manifest, str(tmp_path / "work")
    )
    assert collect_sorted_rows(get_staged_rows(staged_df, wide)) == [(1, *values)]
    assert collect_sorted_rows(get_staged_rows(staged_df, narrow)) == [(1, 1, 2)]
    fields_by_file = dict(
        staged_df.select("file_name", text_fields_array(staged_df)).collect()
    )
    assert fields_by_file["wide.csv"] == [
        None if value is None else str(value) for value in values
    ]
    assert fields_by_file["narrow.csv"][:2] == ["1", "2"] and not any(
        fields_by_file["narrow.csv"][2:]
    )
