"""Run streaming queries and write their micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from ordermart.sources.batches import KeyedTable
from ordermart.sources.schemas import SOURCE_SCHEMAS
from ordermart.sources.warehouse import Warehouse

# Without a watermark, state grows with the number of orders, so keep it in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and state settings for a streaming query.

    Without an `interval`, the query processes all available files and returns; with one, such as "1 minute", it runs
    until stopped. `state_partitions` is fixed by the first run on a target, and defaults to the session's shuffle
    partition count.
    """

    interval: str | None = None
    max_files_per_batch: int = 1000
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, the file source ignores files more than a week older than the latest file it has seen.
        return spark.readStream.options(
            maxFilesPerTrigger=self.max_files_per_batch, maxFileAge="36500d"
        )


def read_bronze_stream(
    spark: SparkSession, folder: str, table: str, config: StreamConfig
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the declared schema of a bronze table."""
    return (
        config.reader(spark)
        .schema(SOURCE_SCHEMAS[table])
        .parquet(folder)
        .select(*SOURCE_SCHEMAS[table].names)
    )


def run(
    warehouse: Warehouse, name: str, writer: DataStreamWriter, config: StreamConfig
) -> None:
    """Start a streaming query from its checkpoint and block until it terminates. Query errors are raised here."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    writer = (
        writer.trigger(processingTime=config.interval)
        if config.interval
        else writer.trigger(availableNow=True)
    )
    with _override_settings(warehouse.spark, settings):
        query = writer.option(
            "checkpointLocation", warehouse.location(name, "checkpoints")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    config: StreamConfig,
) -> None:
    """Run `process_batch` on each micro-batch. It must be idempotent, because Spark replays an interrupted batch."""
    run(
        warehouse,
        name,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        config,
    )


def upsert_streaming_aggregate(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    config: StreamConfig,
) -> DataFrame:
    """Upsert a streaming aggregate into `gold/<name>`, writing only the keys that each batch changes."""
    table = KeyedTable(warehouse.spark, warehouse.location(name, "gold"), keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.replace(batch_id, batch_df):
            _evaluate(batch_df)

    run_batches(warehouse, name, aggregate_df, upsert_batch, config)
    return table.current_or_empty(aggregate_df.schema)


def accumulate_batch_totals(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    config: StreamConfig,
) -> DataFrame:
    """Maintain running totals in `gold/<name>` by adding the per-key output of `aggregate_batch` for each batch."""
    table = KeyedTable(warehouse.spark, warehouse.location(name, "gold"), keys)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(batch_id, aggregate_batch(batch_df)):
            _evaluate(batch_df)

    run_batches(warehouse, name, stream_df, accumulate_batch, config)
    return table.current_or_empty(aggregate_batch(stream_df).schema)


def _evaluate(batch_df: DataFrame) -> None:
    """Force evaluation so that Spark commits the batch's state, even if a replayed batch was already written."""
    batch_df.write.format("noop").mode("overwrite").save()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored once it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
