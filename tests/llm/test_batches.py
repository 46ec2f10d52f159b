from pyspark.sql.functions import expr

from ordermart.llm.batches import (
    BATCH_BYTES,
    map_groups,
    map_partitions,
    get_stage_cache,
)
from tests.support import collect_sorted_rows


def long_texts(spark):
    return spark.range(0, 200, numPartitions=1).select(
        "id", expr("repeat(md5(string(id)), 3125) AS text")
    )


def test_map_partitions_limits_batch_size_for_long_texts(spark):
    sizes_df = map_partitions(
        long_texts(spark),
        lambda batches: ([[batch.nbytes]] for batch in batches),
        "size long",
    )
    assert max(collect_sorted_rows(sizes_df))[0] < 1.1 * BATCH_BYTES


def test_map_groups_does_not_split_group_larger_than_batch(spark):
    groups = long_texts(spark).groupBy(expr("id DIV 100 AS half"))
    assert collect_sorted_rows(
        map_groups(groups, lambda table: [[table.num_rows]], "size long")
    ) == [(100,), (100,)]


def test_stage_cache_is_isolated_between_stages(spark):
    def run_stage(name: str) -> list[tuple]:
        def cache_name(batches):
            for _ in batches:
                yield [[get_stage_cache().setdefault("name", name)]]

        return collect_sorted_rows(
            map_partitions(
                spark.range(0, 24, numPartitions=24), cache_name, "name string"
            ).distinct()
        )

    assert [run_stage("first"), run_stage("second")] == [[("first",)], [("second",)]]
