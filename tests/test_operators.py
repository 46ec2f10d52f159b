"""Compare the skew-resistant operators with brute-force results on random data with a hot key."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from ordermart.operators.components import connected_components
from ordermart.operators.cooccurrence import find_cooccurring_pairs
from ordermart.operators.joins import semi_join, lookup
from ordermart.operators.ordering import Ordered, collapse_runs
from ordermart.operators.proximity import compute_proximity
from ordermart.operators.ranks import quantile_rank, upper_median_rank, values_at_ranks
from ordermart.session import create_local_df
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def events():
    """Return (key, time, tiebreaker, state) rows. Half have the same key, and most of those share a timestamp."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None, ""] + list("abcdwxyz")
    return [
        (
            rng.choice(keys),
            rng.choice([5] * 20 + list(range(10))),
            n,
            rng.choice(["on", "on", "off", None]),
        )
        for n in range(600)
    ]


def group_by_key(events):
    grouped = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3]):
        grouped[event[0]].append(event)
    return grouped.values()


def test_hot_key_is_distributed_across_slices(spark, events):
    sliced_df = Ordered.of(
        create_local_df(spark, events, "k string, t long, n long, s string"),
        ["k"],
        ["t", "n"],
    ).sliced
    sizes = [
        size for _, size in collect_sorted_rows(sliced_df.groupBy("_slice").count())
    ]
    assert max(sizes) < len(events) / 4


def test_running_total_lag_and_lead_span_slices(spark, events):
    ordered = Ordered.of(
        create_local_df(spark, events, "k string, t long, n long, s string"),
        ["k"],
        ["t", "n"],
    )
    windowed = (
        ordered.running_total("total", col("t"))
        .previous("before", col("s"))
        .following("after", col("s"))
    )
    expected = []
    for group in group_by_key(events):
        states = [None, *(event[3] for event in group), None]
        totals = itertools.accumulate(event[1] for event in group)
        expected += [
            (*event, total, states[i], states[i + 2])
            for i, (event, total) in enumerate(zip(group, totals))
        ]
    assert collect_sorted_rows(windowed.rows) == sort_rows(expected)


def test_row_numbers_are_global_without_partition_keys(spark):
    numbered_df = (
        Ordered.of(spark.range(300).selectExpr("299 - id AS x"), [], ["x"])
        .numbered("place")
        .rows
    )
    assert collect_sorted_rows(numbered_df) == [(x, x + 1) for x in range(300)]


def test_collapse_runs_merges_across_slices(spark, events):
    expected = []
    for group in group_by_key(events):
        runs = [
            list(run) for _, run in itertools.groupby(group, key=lambda event: event[3])
        ]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (r[0][0], i + 1, r[0][3], r[0][1], end, len(r))
            for i, (r, end) in enumerate(zip(runs, ends))
        ]
    history_df = collapse_runs(
        create_local_df(spark, events, "k string, t long, n long, s string"),
        ["k"],
        ["t", "n"],
        ["s"],
    )
    assert collect_sorted_rows(history_df) == sort_rows(expected)


@pytest.mark.parametrize("bucket_width", [1, 7, 10**6])
def test_order_statistics_are_exact(spark, bucket_width):
    rng = random.Random(2)
    values = {
        key: [rng.randint(-50, 50) for _ in range(size)]
        for key, size in {"a": 1, "b": 2, None: 9, "hot": 400}.items()
    }
    rows = [(key, value) for key in values for value in values[key]] + [
        ("a", None),
        ("only null", None),
    ]
    ranks = {
        "lower": quantile_rank(1, 2),
        "upper": upper_median_rank,
        "p90": quantile_rank(9, 10),
        "top": quantile_rank(1, 1),
    }
    result_df = values_at_ranks(
        create_local_df(spark, rows, "k string, v long"),
        ["k"],
        "v",
        ranks,
        bucket_width,
    )
    expected = []
    for key, group in values.items():
        group, size = sorted(group), len(group)
        expected.append(
            (
                key,
                size,
                group[(size - 1) // 2],
                group[size // 2],
                group[-(-size * 9 // 10) - 1],
                group[-1],
            )
        )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 400)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:300]
    random_nodes = nodes[300:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((max(star_nodes), node) for node in star_nodes),
        *(tuple(rng.sample(random_nodes, 2)) for _ in range(60)),
    ]
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = connected_components(
        create_local_df(spark, edges + edges[:9] + [(1, None)], "a long, b long"),
        "a",
        "b",
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_cooccurring_pairs_with_large_and_equal_sized_baskets(spark):
    rng = random.Random(4)
    baskets = [
        range(120),
        range(40, 100),
        range(60, 120),
        range(110, 140),
        *(rng.sample(range(150), rng.randint(1, 5)) for _ in range(200)),
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    support = Counter(item for basket in baskets for item in basket)
    basket_items_df = create_local_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket long, item long",
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert collect_sorted_rows(
        find_cooccurring_pairs(basket_items_df, block_size=16)
    ) == sort_rows(expected)


def test_single_large_basket_is_not_expanded_into_pairs(spark):
    large_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_df = create_local_df(
        spark, [(1, 7), (1, 8), (2, 9), (2, -5)], "basket long, item long"
    )
    assert collect_sorted_rows(
        find_cooccurring_pairs(large_df.unionByName(small_df))
    ) == [(7, 8, 2, 2, 2)]


def test_proximity_for_dense_and_remote_locations(spark):
    rng = random.Random(5)

    def sample_points(count, lat, lng, stddev):
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(count)]

    remote_sites = [(89.9, 10.0), (0.0, 0.0), (-17.0, 179.99)]
    sites = (
        sample_points(300, -23.5, -46.6, 0.3)
        + sample_points(20, -10, -50, 6)
        + remote_sites
    )
    sites = [(lat, lng, rng.randint(1, 4)) for lat, lng in sites + sites[:5]]
    points = (
        sample_points(150, -23.5, -46.6, 0.5)
        + [site[:2] for site in sites[:3]]
        + [
            (89.9, -170.0),
            (-17.0, -179.99),
            (23.5, 133.4),
        ]
    )

    def haversine_km(a, b):
        lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
        h = (
            math.sin((lat_b - lat_a) / 2) ** 2
            + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
        )
        return 2 * 6371 * math.asin(math.sqrt(h))

    expected = [
        (
            n,
            min(haversine_km(point, site[:2]) for site in sites),
            sum(site[2] for site in sites if haversine_km(point, site[:2]) <= 50),
        )
        for n, point in enumerate(points)
    ]
    result_df = compute_proximity(
        create_local_df(
            spark,
            [(n, *point) for n, point in enumerate(points)],
            "n long, lat double, lng double",
        ),
        create_local_df(spark, sites, "lat double, lng double, weight long"),
        "n",
        50,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_local_df(spark, [("a", 1), (None, 2), ("z", 3)], "k string, n long")
    lookup_df = create_local_df(spark, [("a", "x"), (None, "y")], "k string, v string")
    assert collect_sorted_rows(lookup(df, lookup_df, "k"), "n", "v") == [
        (1, "x"),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(
        lookup(df, lookup_df, "k", match_nulls=True), "n", "v"
    ) == [(1, "x"), (2, "y"), (3, None)]
    assert collect_sorted_rows(
        semi_join(df, lookup_df.unionByName(lookup_df), "k")
    ) == [("a", 1)]
