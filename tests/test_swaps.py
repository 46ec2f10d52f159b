"""Tests for rollback and recovery of multi-table swaps under injected file system and catalog failures."""

from itertools import count
from pathlib import Path

import pytest

from ordermart import storage
from ordermart.cli import main
from ordermart.sources import swaps
from ordermart.sources.exports import MANIFEST
from ordermart.sources.loader import ingest_bronze, reload_bronze
from ordermart.sources.warehouse import TableWrite, Warehouse
from tests.support import collect_sorted_rows, write_files

NAMES = ("first", "second", "third")
# One rename for the journal record, two for each of the two existing tables, and one for the new table.
RENAME_COUNT = 6


def publish(
    warehouse: Warehouse, version: str, table_names=NAMES, partition_by=()
) -> None:
    df = warehouse.spark.range(1).selectExpr("id", f"'{version}' AS version")
    warehouse.publish_tables(
        [TableWrite(df, name, "journalled", partition_by) for name in table_names]
    )


def stored(spark, root: Path) -> dict[str, str]:
    table_dirs = [
        table_dir
        for table_dir in root.glob("journalled/*")
        if not table_dir.name.startswith("_")
    ]
    return {
        table_dir.name: spark.read.parquet(str(table_dir)).first().version
        for table_dir in table_dirs
    }


def inject_rename_failures(
    monkeypatch, should_fail, fail_after_rename: bool = False
) -> None:
    call_counter = count()

    def flaky_move(spark, path: str, destination: str) -> None:
        is_failing_call = should_fail(next(call_counter))
        if fail_after_rename or not is_failing_call:
            storage.move(spark, path, destination)
        if is_failing_call:
            raise OSError("made-up failure")

    monkeypatch.setattr(swaps, "move", flaky_move)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse.at(spark, str(tmp_path))
    publish(warehouse, "old", NAMES[:2])
    return warehouse


@pytest.mark.parametrize("renames", range(2, RENAME_COUNT))
def test_recovery_completes_swap_after_failed_rollback(
    spark, warehouse, tmp_path, monkeypatch, renames
):
    inject_rename_failures(monkeypatch, lambda call_index: call_index >= renames)
    with pytest.raises(OSError, match="made-up"):
        publish(warehouse, "new", partition_by=["version"])
    monkeypatch.undo()
    assert main(["recover", "--target", str(tmp_path)]) == 0
    assert stored(spark, tmp_path) == dict.fromkeys(NAMES, "new")
    assert all(
        collect_sorted_rows(spark.table(f"journalled.{name}")) == [(0, "new")]
        for name in NAMES
    )
    assert [
        spark.read.parquet(str(backup_dir)).first().version
        for backup_dir in tmp_path.glob("replaced/*/*/*")
    ] == ["old"] * 2
    assert warehouse.recover() == []


@pytest.mark.parametrize("takes_effect", [False, True])
def test_any_single_rename_failure_rolls_back_swap(
    spark, warehouse, tmp_path, monkeypatch, takes_effect
):
    for failing_index in range(RENAME_COUNT):
        inject_rename_failures(
            monkeypatch, lambda call_index: call_index == failing_index, takes_effect
        )
        with pytest.raises(OSError, match="made-up"):
            publish(warehouse, "new")
        assert stored(spark, tmp_path) == {"first": "old", "second": "old"}
        assert not [
            *tmp_path.glob("journalled/_draft*"),
            *tmp_path.glob("_swaps/*.json*"),
        ]


def test_publishing_affected_table_completes_pending_swap_first(
    spark, warehouse, tmp_path, monkeypatch
):
    inject_rename_failures(monkeypatch, lambda call_index: call_index >= 3)
    with pytest.raises(OSError, match="made-up"):
        publish(warehouse, "new")
    inject_rename_failures(monkeypatch, lambda call_index: call_index >= 1)
    with pytest.raises(OSError, match="made-up"):
        warehouse.recover()
    monkeypatch.undo()
    publish(warehouse, "apart", ["other"])
    assert stored(spark, tmp_path) == {"first": "new", "other": "apart"}
    publish(warehouse, "newest", ["second"])
    assert stored(spark, tmp_path) == {
        "first": "new",
        "second": "newest",
        "third": "new",
        "other": "apart",
    }


def test_rows_ingested_after_interrupted_swap_are_preserved(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path / "warehouse")
    orders_manifest = [entry for entry in MANIFEST if entry.table == "raw_orders"]
    first_export, second_export, third_export = (
        write_files(
            tmp_path / f"exports{drop_id}",
            {f"{drop_id}/orders.csv": f"order_id\no{drop_id}\n"},
        )
        for drop_id in (1, 2, 3)
    )
    reload_bronze(spark, first_export, target, orders_manifest)
    inject_rename_failures(monkeypatch, lambda call_index: call_index >= 2)
    with pytest.raises(OSError, match="made-up"):
        reload_bronze(spark, second_export, target, orders_manifest)
    monkeypatch.undo()
    ingest_bronze(spark, third_export, target, orders_manifest)
    assert Warehouse.at(spark, target).recover() == []
    assert collect_sorted_rows(spark.table("bronze.raw_orders"), "order_id") == [
        ("o2",),
        ("o3",),
    ]


def test_recovery_registers_tables_after_catalog_failure(spark, warehouse, monkeypatch):
    def failing_declare_table(*_) -> None:
        raise OSError("made-up failure")

    monkeypatch.setattr(Warehouse, "declare_table", failing_declare_table)
    with pytest.raises(OSError, match="made-up"):
        publish(warehouse, "new", partition_by=["version"])
    monkeypatch.undo()
    assert warehouse.recover() == [f"journalled/{name}" for name in NAMES]
    assert all(
        collect_sorted_rows(spark.table(f"journalled.{name}")) == [(0, "new")]
        for name in NAMES
    )


def test_missing_staging_directory_leaves_tables_unchanged(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError), warehouse.replacing_all(
        [(name, "journalled") for name in NAMES]
    ) as staging_paths:
        spark.range(1).write.parquet(staging_paths[0])
    assert stored(spark, tmp_path) == {"first": "old", "second": "old"}
