"""Parquet directories clustered by a key, to support key lookups without a full scan.

Large tables are hash-partitioned into buckets on the key, and the bucket count grows with the row count. Readers list
and open only the buckets for the requested keys. Each file is sorted by the key and uses small pages, so the Parquet
page index can skip all other pages. The cost of looking up a few keys is therefore independent of table size.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_or, broadcast, call_function, col, expr, lit, pmod
from pyspark.sql.types import IntegralType, StringType, StructType

from ordermart.operators.joins import find_hot_values, lookup
from ordermart.session import create_local_df, union_all
from ordermart.storage import (
    exists,
    make_folder,
    matching,
    materialize,
    read_bytes,
    write_bytes,
)

ROWS_PER_BUCKET = 1_000_000
ROWS_PER_PAGE = 2048
# Maximum number of keys pushed down as a Parquet filter. Larger sets still prune buckets, but read them in full.
MAX_PUSHDOWN_KEYS = 256

_LAYOUT_FILE = "_layout.json"
# Spark pushes longer IN lists down to Parquet as a single set, which prunes only by its min and max values.
_MAX_IN_LIST_SIZE = 10
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**18


def sorted_writer(df: DataFrame, *sort_cols: str) -> DataFrameWriter:
    """Return a writer that produces individually sorted files with small pages, without a shuffle."""
    writer = df.sortWithinPartitions(*sort_cols).write.option(
        "parquet.page.row.count.limit", ROWS_PER_PAGE
    )
    # IDs are mostly hexadecimal, which zstd compresses by half and Snappy does not compress at all.
    return writer.option("compression", "zstd").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_clustered(
    df: DataFrame,
    path: str,
    key: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    joined_on: Sequence[DataFrame] = (),
) -> None:
    """Write `df` clustered by `key`. A bucket that contains a hot key is split across multiple tasks and files.

    If `df` is the result of joins, pass the inputs' join keys as single-column DataFrames in `joined_on`. The first
    must be the column that becomes `key`, from the input with roughly as many rows as the result. The joins then run
    only once and, unless a join key is skewed, buckets align with the last join's partitions to avoid another shuffle.
    """
    spark = df.sparkSession
    num_buckets = -(-(joined_on[0] if joined_on else df).count() // rows_per_bucket)
    if num_buckets <= 1:
        sorted_writer(df, key).parquet(path, "overwrite")
        return
    if joined_on and not any(find_hot_values(*joined_on)):
        # Spark partitions with the same hash function, and skips the repartition if a join has already done it.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = -(-num_buckets // num_partitions) * num_partitions
        hash_name = "hash"
        bucketed_df = df.repartition(*joined_on[0].columns).withColumn(
            "_bucket", _bucket_id(key, num_buckets, hash_name)
        )
    else:
        hash_name = "xxhash64"
        bucketed_df = df.withColumn(
            "_bucket", _bucket_id(key, num_buckets, hash_name)
        ).hint("rebalance", "_bucket")
    sorted_writer(bucketed_df, "_bucket", key).parquet(path, "overwrite", "_bucket")
    written_buckets = {
        int(bucket_dir.rpartition("=")[2])
        for bucket_dir in matching(spark, f"{path}/_bucket=*")
    }
    for bucket in set(range(num_buckets)) - written_buckets:
        make_folder(spark, f"{path}/_bucket={bucket}")
    # If the job crashes before the layout file is written, the data is still correct and reads just scan every bucket.
    layout = {
        "key": key,
        "buckets": num_buckets,
        "hashing": hash_name,
        "schema": df.schema.jsonValue(),
    }
    write_bytes(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout).encode())


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` was large enough for `write_clustered` to partition it into buckets."""
    return exists(spark, f"{path}/{_LAYOUT_FILE}")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not. Null matches null.

    Uses a Bloom filter of bounded size, so `df` is not shuffled and only the first DataFrame needs an exact join.
    More keys only increase the false positive rate.
    """
    key_types = [input_df.schema[key].dataType for input_df in (df, keys_df)]
    if not (
        key_types == [StringType()] * 2
        or all(isinstance(key_type, IntegralType) for key_type in key_types)
    ):
        return df, df.limit(0)
    hash_sql = f"xxhash64(string({key}), 'sieve')"
    word_index = expr(f"pmod({hash_sql}, {_BLOOM_FILTER_WORDS})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40)
        )
    )
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


@dataclass(frozen=True)
class Keys:
    """A set of lookup keys: the distinct `values` of the string or integer column `name`. Null counts as a key.

    Small sets are also collected to the driver as `listed`, which is None otherwise.
    """

    name: str
    values: DataFrame
    listed: list | None

    @classmethod
    def of(
        cls, name: str, dfs: Sequence[DataFrame], scratch_dir: str | None = None
    ) -> "Keys":
        """Materialize the distinct keys across `dfs`, so that Spark knows their size and can broadcast a small set."""
        keys_df = materialize(
            union_all(df.select(name) for df in dfs).distinct(), scratch_dir
        )
        if not isinstance(keys_df.schema[0].dataType, (StringType, IntegralType)):
            raise TypeError(f"{name} must be text or an integer to serve as a key")
        first_keys = [value for (value,) in keys_df.take(MAX_PUSHDOWN_KEYS + 1)]
        return cls(
            name, keys_df, first_keys if len(first_keys) <= MAX_PUSHDOWN_KEYS else None
        )

    @property
    def is_empty(self) -> bool:
        return self.listed == []

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set."""
        if self.listed is None:
            return lookup(df, self.values, self.name, "left_semi", match_nulls=True)
        key_col = col(self.name)
        non_null = [value for value in self.listed if value is not None]
        in_filters = (
            key_col.isin(non_null[i : i + _MAX_IN_LIST_SIZE])
            for i in range(0, len(non_null), _MAX_IN_LIST_SIZE)
        )
        return df.filter(
            reduce(
                or_, in_filters, key_col.isNull() if None in self.listed else lit(False)
            )
        )

    def not_among(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in this set."""
        return lookup(df, self.values, self.name, "left_anti", match_nulls=True)

    def read(self, *paths: str, exact: bool = True) -> DataFrame:
        """Read the rows for these keys from one `write_clustered` directory or any number of plain Parquet directories.

        Unless `exact`, other rows may be included. This saves a shuffle when a later join on the key drops them anyway.
        """
        spark = self.values.sparkSession
        layout_path = f"{paths[0]}/{_LAYOUT_FILE}"
        layout = (
            json.loads(read_bytes(spark, layout_path))
            if len(paths) == 1 and exists(spark, layout_path)
            else {}
        )
        if layout.get("key") != self.name:
            return self.among(spark.read.parquet(*paths, recursiveFileLookup=True))
        # The collect is bounded: at most one ID per bucket directory that a full scan would have to list.
        bucket_col = _bucket_id(
            self.name, layout["buckets"], layout.get("hashing", "xxhash64")
        )
        buckets = self.values.select(bucket_col).distinct().collect()
        schema = StructType.fromJson(layout["schema"])
        bucket_paths = [f"{paths[0]}/_bucket={bucket}" for (bucket,) in buckets]
        if not bucket_paths:
            return create_local_df(spark, [], schema)
        df = spark.read.schema(schema).parquet(*bucket_paths)
        if self.listed is not None:
            return self.among(df)
        candidates_df, _ = split_by_bloom_filter(df, self.values, self.name)
        return self.among(candidates_df) if exact else candidates_df


def _bucket_id(key: str, num_buckets: int, hash_name: str) -> Column:
    # Cast to string so that integers of different widths hash to the same bucket.
    return pmod(call_function(hash_name, col(key).cast("string")), lit(num_buckets))
