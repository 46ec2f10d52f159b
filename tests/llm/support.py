"""Small test corpora and pure-Python reference implementations for verifying the operators."""

import math
import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermart.session import create_local_df
from tests.support import get_data_folder

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns. Operators must neither read these columns nor fail on them.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "label",
    "score",
    "length",
    "start",
    "key",
    "words",
    "position",
    "tie",
    "spans",
    "group",
)

# Null, empty and blank text, a duplicate row, a null ID, control characters, and very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (None, "a row without an id"),
    (9005, "nul\x00byte \U0001f600 é́ 世界 İ"),
    (9006, " ".join(f"w{number % 7919}" for number in range(150_000))),
    (9007, "x" * 20_000),
]

INVALID_VECTORS = [
    (-4, None),
    (-3, [1.0, None]),
    (-2, [math.nan, 1.0]),
    (-1, [1.0, -math.inf]),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(num_partitions)


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    conflicting_columns = (
        "components",
        "distances",
        "position",
        "part",
        "code",
        "error",
        "rank",
        "score",
        "query_block",
        "x",
    )
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting_columns)
    ).repartition(3)


def quantize_vectors(rows: Iterable[tuple], scale: int, dimensions: int) -> list[tuple]:
    """Quantize valid vectors to integers and zero-pad them to `dimensions`, dropping invalid vectors."""
    return [
        (
            vec_id,
            [math.floor(x * scale) for x in vector] + [0] * (dimensions - len(vector)),
        )
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def load_sample_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        f"{get_data_folder(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def tokenize_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
