from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart.plans.build import publish_dim_products, publish_stg_sellers
from ordermart.session import side_by_side, create_local_df
from ordermart.sources import batches
from ordermart.sources.batches import BatchLog, KeyedTable
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import exists, matching, materialize, working_folder
from tests.support import make_arrow_table, write_landing_file, collect_sorted_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path))


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "k string, v long")


def test_layer_name_is_trimmed_and_optional(spark, warehouse):
    warehouse.publish_table(make_key_value_df(spark, ("a", 1)), "layered", " marts ")
    warehouse.publish_table(make_key_value_df(spark, ("b", 2)), "plain")
    assert collect_sorted_rows(spark.table("marts.layered")) + collect_sorted_rows(
        spark.table("default.plain")
    ) == [("a", 1), ("b", 2)]


def test_overwrite_removes_stale_partitions(spark, warehouse, tmp_path):
    def publish(*rows):
        return warehouse.publish_table(
            create_local_df(spark, rows, "day date, v long"),
            "daily",
            "gold",
            partition_by=["day"],
        )

    publish((date(2018, 1, 1), 1), (date(2018, 1, 2), 2))
    assert collect_sorted_rows(publish((date(2018, 1, 2), 3), (None, 4))) == [
        (date(2018, 1, 2), 3),
        (None, 4),
    ]
    assert not (tmp_path / "gold/daily/day=2018-01-01").exists()


def test_products_are_written_sorted_by_category(spark, as_if_large, awkward, tmp_path):
    publish_dim_products(spark, awkward, str(tmp_path))
    files = sorted((tmp_path / "gold/dim_products").glob("part-*"))
    categories = [
        name
        for file in files
        for name in pq.read_table(file)["product_category_name_en"].to_pylist()
    ]
    assert len(files) > 1 and categories == sorted(categories)


def test_silver_view_reflects_bronze_changes(spark, tmp_path):
    write_landing_file(
        tmp_path / "raw_sellers",
        make_arrow_table("raw_sellers", [{"seller_id": " s1"}]),
    )
    publish_stg_sellers(spark, str(tmp_path), str(tmp_path / "warehouse"))
    write_landing_file(
        tmp_path / "raw_sellers",
        make_arrow_table("raw_sellers", [{"seller_id": "s2 "}]),
    )
    spark.catalog.refreshTable("bronze.raw_sellers")
    assert spark.catalog.getTable("silver.stg_sellers").tableType == "VIEW"
    assert collect_sorted_rows(spark.table("silver.stg_sellers"), "seller_id") == [
        ("s1",),
        ("s2",),
    ]


def test_managed_table_is_never_overwritten(spark, warehouse):
    make_key_value_df(spark, ("mine", 1)).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish_table(make_key_value_df(spark), "precious")
    assert collect_sorted_rows(spark.table("precious")) == [("mine", 1)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with working_folder(spark) as work_dir:
        files = materialize(spark.range(3), work_dir).inputFiles()
        assert files and all(
            spark.conf.get("spark.checkpoint.dir") in path for path in files
        )
    assert not exists(spark, work_dir)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda n: results.append(1 / n), [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    assert log.append("a", make_key_value_df(spark, ("x", 1))) and not log.append(
        "a", make_key_value_df(spark, ("x", 9))
    )
    log.append("b", make_key_value_df(spark, ("y", 9)))
    # Simulate a crash just before the commit.
    next(Path(tmp_path).glob("*/batch-b/_SUCCESS")).unlink()
    assert collect_sorted_rows(log.read()) == [("x", 1)]
    assert log.append("b", make_key_value_df(spark, ("y", 2)))
    assert (log.batch_ids(), collect_sorted_rows(log.read())) == (
        ["a", "b"],
        [("x", 1), ("y", 2)],
    )
    with pytest.raises(ValueError):
        log.append("../elsewhere", make_key_value_df(spark))


@pytest.mark.parametrize("compact_after", [1, 32])
def test_batches_upsert_and_delete_by_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_after)
    table.start(
        make_key_value_df(
            spark, ("kept", 1), ("kept", 1), ("many", 1), ("gone", 1), (None, 1)
        )
    )
    table.replace(
        9,
        make_key_value_df(spark, ("many", 2), ("many", 3), (None, 2), ("back", 2)),
        cleared=make_key_value_df(spark, ("gone", 0)),
    )
    table.replace(
        10,
        make_key_value_df(spark),
        cleared=make_key_value_df(spark, ("back", 0), ("many", 0)),
    )
    table.replace(1, make_key_value_df(spark, ("back", 4)))
    table.replace(9, make_key_value_df(spark, ("kept", 9)))
    table.start(make_key_value_df(spark, ("again", 9)))
    assert collect_sorted_rows(table.current()) == [
        ("back", 4),
        ("kept", 1),
        ("kept", 1),
        (None, 2),
    ]


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    for batch_id, rows in (
        (0, [("a", 1), (None, 1)]),
        (1, [(None, 2), ("b", 2)]),
        (1, [(None, 2), ("b", 2)]),
    ):
        table.add(batch_id, make_key_value_df(spark, *rows))
    assert collect_sorted_rows(table.current()) == [("a", 1), ("b", 2), (None, 3)]
    assert collect_sorted_rows(table.keys_of(1)) == [("b",), (None,)]


@pytest.mark.parametrize("partition_by", [(), ("k",)])
def test_failed_overwrite_preserves_existing_table(
    spark, warehouse, tmp_path, partition_by
):
    warehouse.publish_table(
        make_key_value_df(spark, ("old", 1)), "sturdy", "gold", partition_by
    )
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "'new' AS k", "if(id < 90, id, raise_error('made up')) AS v"
    )
    with pytest.raises(Exception, match="made up"):
        warehouse.publish_table(failing_df, "sturdy", "gold", partition_by)
    assert collect_sorted_rows(spark.table("gold.sturdy"), "k", "v") == [("old", 1)]
    assert [folder.name for folder in (tmp_path / "gold").iterdir()] == ["sturdy"]

    assert collect_sorted_rows(
        warehouse.publish_table(
            make_key_value_df(spark, ("new", 2)), "sturdy", "gold", partition_by
        )
    ) == [("new", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, (tmp_path / "replaced/gold/sturdy").iterdir())),
        "k",
        "v",
    ) == [("old", 1)]


def test_batch_write_avoids_listing_full_history(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.start(make_key_value_df(spark, ("a", 1)))
    snapshot = tmp_path / f"{0:010d}"
    for sequence in range(1, 1000):
        (tmp_path / f"{sequence:010d}").symlink_to(snapshot)
    listed_paths = []
    monkeypatch.setattr(
        batches,
        "matching",
        lambda *args: (paths := matching(*args), listed_paths.extend(paths))[0],
    )
    table.add(1000, make_key_value_df(spark, ("a", 2)))
    assert len(listed_paths) < 100
    assert (
        collect_sorted_rows(table.read()) == [("a", 3)]
        and table.last_batch_id() == "1000"
    )
