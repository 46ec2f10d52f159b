import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.session import build_session
from ordermart.sources.schemas import SOURCE_SCHEMAS
from tests.support import LARGE_DATA_SETTINGS, connect_duckdb, get_data_folder, settings

# Key columns that the `awkward` fixture skews, by table.
HOT_KEYS = {
    "raw_order_items": ("order_id", "seller_id", "product_id"),
    "raw_order_payments": ("order_id",),
    "raw_order_reviews": ("order_id",),
    "raw_customers": ("customer_unique_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the smallest dataset with synthetic edge cases added: exact duplicates, random nulls, and hot keys."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = random.Random(7)
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        rows = table.to_pylist()
        extra_rows = rng.sample(rows, len(rows) // 10)
        if name != "raw_order_updates":
            extra_rows += [
                {**row, rng.choice(table.column_names): None}
                for row in rng.sample(rows, len(rows) // 5)
            ]
        for key in HOT_KEYS.get(name, ()):
            hot_value = next(row[key] for row in rows[len(rows) // 2 :] if row[key])
            extra_rows += [
                {**row, key: hot_value} for row in rng.sample(rows, len(rows) // 3)
            ]
        pq.write_table(
            pa.Table.from_pylist(rows + extra_rows, table.schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def awkward_sql(awkward):
    return connect_duckdb(awkward)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet").slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)
