"""Loads with detected types, from made-up exports whose columns and types change from drop to drop."""

import pytest

from ordermart.sources.evolution import as_declared, evolve_bronze
from ordermart.sources.exports import MANIFEST
from ordermart.sources.loader import ingest_bronze
from tests.support import at, collect_sorted_rows, write_files

SELLERS, CATEGORIES = (
    entry
    for entry in MANIFEST
    if entry.table in ("raw_sellers", "raw_product_category")
)

EARLY_DROPS = {
    "1/sellers.csv": "﻿seller_zip_code_prefix,fee,since,note\n01037,9,2018-01-02,\n4,4,4,4,one field too many\n",
    "1/product_category.csv": "pt,en\nlivros,books\n",
    "2/sellers.csv": "fee,seller_zip_code_prefix\n9.90,12345\n",
    "3/sellers.csv": "fee,never\nx,1\na,b,c\na,b,c\n",
}
LATE_DROPS = {
    "4/sellers.csv": "seller_zip_code_prefix,note,Fee,drop_id,`a b.${user.name}`\nunknown,7,é,x,\n",
    "4/product_category.csv": "pt,en,es\n",
}
EXPECTED_SCHEMA_CHANGES = [
    ("raw_product_category", "string_field_0", 1, None, "string", 0, 0),
    ("raw_product_category", "string_field_1", 1, None, "string", 0, 0),
    ("raw_product_category", "string_field_2", 4, None, "string", 0, 0),
    ("raw_sellers", "Fee", 4, None, "string", 0, 0),
    ("raw_sellers", "`a b.${user.name}`", 4, None, "string", 0, 0),
    ("raw_sellers", "drop_id", 4, None, "string", 0, 0),
    ("raw_sellers", "fee", 1, None, "bigint", 0, 0),
    ("raw_sellers", "fee", 2, "bigint", "double", 1, 0),
    ("raw_sellers", "note", 1, None, "string", 0, 0),
    ("raw_sellers", "note", 4, "string", "bigint", 0, 0),
    ("raw_sellers", "seller_zip_code_prefix", 1, None, "bigint", 0, 0),
    ("raw_sellers", "seller_zip_code_prefix", 4, "bigint", "string", 2, 10),
    ("raw_sellers", "since", 1, None, "timestamp", 0, 0),
]


@pytest.mark.parametrize(
    "runs",
    [(EARLY_DROPS, LATE_DROPS), (LATE_DROPS, EARLY_DROPS | LATE_DROPS)],
    ids=["in order", "late first and again"],
)
def test_adds_columns_and_widens_types_preserving_original_values(
    spark, tmp_path, runs
):
    warehouse_path = str(tmp_path / "warehouse")
    for run_id, files in enumerate(runs):
        changes_df = evolve_bronze(
            spark,
            write_files(tmp_path / f"run{run_id}", files),
            warehouse_path,
            [SELLERS, CATEGORIES],
        )
    assert collect_sorted_rows(changes_df) == EXPECTED_SCHEMA_CHANGES
    assert collect_sorted_rows(spark.table("bronze.schema_changes")) == [
        change[:5] for change in EXPECTED_SCHEMA_CHANGES
    ]
    sellers_df = spark.table("bronze.raw_sellers")
    assert sellers_df.columns[:6] == [
        "seller_zip_code_prefix",
        "fee",
        "since",
        "note",
        "Fee_",
        "drop_id_",
    ]
    assert collect_sorted_rows(sellers_df) == [
        ("01037", 9.0, at("2018-01-02"), None, None, None, None, 1),
        ("12345", 9.9, None, None, None, None, None, 2),
        ("unknown", None, None, 7, "é", "x", None, 4),
    ]
    mart = as_declared(spark, warehouse_path)
    assert collect_sorted_rows(mart["stg_product_category"]) == [("livros", "books")]
    assert collect_sorted_rows(mart["raw_sellers"])[0] == (None, "01037", None, None)


def test_load_keeps_existing_partitions_and_rejects_mixed_schema_modes(spark, tmp_path):
    def load_drop(drop_id: int, value: str, detect_types: bool = True) -> None:
        folder = write_files(
            tmp_path / f"run{drop_id}", {f"{drop_id}/sellers.csv": f"zip\n{value}\n"}
        )
        ingest_bronze(
            spark,
            folder,
            str(tmp_path / "warehouse"),
            [SELLERS],
            detect_types=detect_types,
        )

    load_drop(1, "12345")
    assert collect_sorted_rows(spark.table("bronze.raw_sellers")) == [(12345, 1)]
    existing_files = set(tmp_path.glob("warehouse/bronze_text/*/*/part-*"))
    load_drop(2, "unknown")
    assert collect_sorted_rows(spark.table("bronze.raw_sellers")) == [
        ("12345", 1),
        ("unknown", 2),
    ]
    assert existing_files < set(tmp_path.glob("warehouse/bronze_text/*/*/part-*"))
    with pytest.raises(ValueError, match="detected types"):
        load_drop(3, "1", detect_types=False)
