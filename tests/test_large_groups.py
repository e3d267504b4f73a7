"""Tests for partitioned operators, using partitions and blocks small enough to split groups."""

import random
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from candlemill.operators.graphs import connected_components, resolve_paths
from candlemill.operators.ordering import range_partition, with_row_positions
from candlemill.operators.pivot_tiles import build_pivot_tiles
from candlemill.operators.similarity import correlation_groups, similar_pairs
from candlemill.queries.index import QUERIES, expected_sql
from candlemill.schemas import BAR_UPDATES, SECTOR_MAP
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import at, day, update

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_positions_and_lag_lead_values_span_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rows = sorted(
        ("hot" if n % 3 else f"g{n % 40}", n, n % 5 or None) for n in range(600)
    )
    unordered = spark.createDataFrame(rows[::-1], "key string, n int, payload int")
    partitioned = range_partition(unordered, ["key"], ["n"])
    assert partitioned.groupBy("slice").count().agg(F.max("count")).first()[0] < 60
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        padded_payloads = [None, *(payload for _, _, payload in group_rows), None]
        for i, row in enumerate(group_rows):
            expected.append(
                (
                    *row,
                    i + 1,
                    len(group_rows),
                    padded_payloads[i],
                    padded_payloads[i + 2],
                )
            )
    result = with_row_positions(partitioned, ["key"], ["n"], col("payload")).drop(
        "slice"
    )
    assert result.orderBy("key", "n").collect() == expected


@pytest.mark.parametrize(
    "name",
    [
        "bar_version_history",
        "momentum_quintiles",
        "sector_rotation",
        "volatility_ranks",
    ],
)
def test_results_are_independent_of_partitioning(
    spark, awkward_market, configure, name
):
    configure(MANY_PARTITIONS_CONF)
    expected = run_sql(expected_sql(name), awkward_market)
    assert_same_rows(QUERIES[name](spark, awkward_market), expected)


def test_resolve_paths_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(0)
    edges = {node: rng.randrange(205) for node in range(200)}
    edges |= {node: node + 1 for node in range(300, 400)} | {
        500: 501,
        501: 500,
        502: 500,
        503: 503,
    }

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    result = resolve_paths(
        spark.createDataFrame(list(edges.items()), "node int, target int")
    )
    assert sorted(result.collect()) == [
        (node, *traverse(node)) for node in sorted(edges)
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 90)
    paths = [nodes[:40], nodes[40:42]]
    star = nodes[42:]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(max(star), node) for node in star]
    result = connected_components(
        spark.createDataFrame(edges * 2, "node int, target int")
    )
    expected = [
        (node, min(component))
        for component in [*paths, star]
        for node in component
        if node != min(component)
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_connected_components_ignores_self_loops(spark):
    result = connected_components(
        spark.range(3).selectExpr("id AS node", "id AS target")
    )
    assert result.columns == ["node", "component"] and result.collect() == []


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic vectors and all pairs with a cosine similarity of at least 0.8.

    The vectors share a market factor and include pairs near the threshold and exact duplicates.
    """
    noise = np.random.default_rng(0).normal(size=(1200, 120))
    matrix = noise + 0.5 * noise[-1]
    matrix[:150] = matrix[150:300] + 0.75 * noise[:150]
    matrix[300:340] = matrix[300]
    matrix = matrix[:-1]
    rows = [(f"T{n:04}", list(enumerate(row))) for n, row in enumerate(matrix.tolist())]
    schema = "ticker string, entries array<struct<day:int, value:double>>"
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    pairs = combinations(range(len(rows)), 2)
    true_pairs = {
        (rows[a][0], rows[b][0]): cosines[a, b]
        for a, b in pairs
        if cosines[a, b] >= 0.8
    }
    return spark.createDataFrame(rows, schema), true_pairs


def test_similar_pairs_has_high_recall_and_no_duplicates_or_false_positives(planted):
    vectors, true_pairs = planted
    result = similar_pairs(vectors, block_size=100).collect()
    assert len({(a, b) for a, b, _ in result}) == len(result) >= len(true_pairs) - 2
    assert all(
        similarity == pytest.approx(true_pairs[a, b]) for a, b, similarity in result
    )


@pytest.mark.parametrize("miss_rate", [0, 1e-6])
def test_correlation_groups_match_brute_force_across_many_tiles(
    spark, planted, miss_rate
):
    vectors, true_pairs = planted
    sectors = {
        f"T{n:04}": "Fuels" if n % 7 == 0 else "Ores" for n in range(vectors.count())
    }
    groups = {ticker: {ticker} for ticker in sectors}
    for a, b in true_pairs:
        if sectors[a] == sectors[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    sector_map = spark.createDataFrame(list(sectors.items()), SECTOR_MAP)
    result = correlation_groups(
        vectors, sector_map, miss_rate=miss_rate, block_size=150
    ).collect()
    assert sorted(result) == [
        (ticker, min(group), len(group)) for ticker, group in groups.items()
    ]


def test_pivot_tiles_prune_distant_cluster_pairs_and_keep_connected_ones(spark):
    centroids = np.eye(50)[:4]
    centroids[3] = 0.78 * centroids[2] + np.sqrt(1 - 0.78**2) * centroids[3]
    matrix = np.repeat(centroids, 60, axis=0) + np.random.default_rng(0).normal(
        0, 0.01, (240, 50)
    )
    rows = [
        (f"T{n:03}", "Ores", list(enumerate(row)))
        for n, row in enumerate(matrix.tolist())
    ]
    schema = (
        "ticker string, sector string, entries array<struct<day:int, value:double>>"
    )
    vectors = spark.createDataFrame(rows, schema)
    tiles = (
        build_pivot_tiles(vectors, 0.8, block_size=30)
        .select("low_block", "high_block")
        .distinct()
    )
    # Eight blocks form 36 pairs. Pruning keeps 3 per isolated cluster and 10 for the connected two.
    assert tiles.count() == 16
    groups = (
        correlation_groups(vectors, vectors, block_size=30).drop("ticker").distinct()
    )
    assert sorted(groups.collect()) == [("T000", 60), ("T060", 60), ("T120", 120)]
