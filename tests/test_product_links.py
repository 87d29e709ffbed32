"""Test PageRank against a closed-form solution, and product families against breadth-first search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsift.operators.components import connected_components
from starsift.plans import product_links
from starsift.sources.database import read_collection
from tests.comparison import assert_same_rows, rows
from tests.samples import write_database


def read_links(spark, database, relation):
    latest = {
        row.asin: row.related
        for row in read_collection(spark, database, "meta").orderBy("_id").collect()
    }
    latest.pop(None, None)
    return {
        asin: (set((related or {}).get(relation) or ()) & latest.keys()) - {asin}
        for asin, related in latest.items()
    }


def find_reference_components(nodes, edges):
    neighbours = defaultdict(set)
    unvisited = set(nodes)
    components = []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            members.extend(neighbours[member] & unvisited)
            unvisited -= neighbours[member]
        components.append(sorted(members))
    return sorted(components)


def assert_solves_pagerank(spark, database):
    links = read_links(spark, database, "also_bought")
    index = {asin: position for position, asin in enumerate(links)}
    num_nodes = len(links)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for asin, targets in links.items():
        transition_matrix[
            [index[target] for target in targets or links], index[asin]
        ] = 1 / len(targets or links)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    in_degrees = Counter(target for targets in links.values() for target in targets)

    result = product_links.also_bought_pagerank(spark, database).collect()
    assert {row.asin: row.score for row in result} == pytest.approx(
        dict(zip(links, expected)), rel=1e-3
    )
    assert {row.asin: row.in_links for row in result} == {
        asin: in_degrees[asin] for asin in links
    }
    assert sum(row.score for row in result) == pytest.approx(1, abs=1e-12)


def test_pagerank_handles_dirty_links(spark, unruly_shop, as_if_large):
    assert_solves_pagerank(spark, unruly_shop)


def test_pagerank_propagates_hub_score_through_chain_into_cycle(spark, tmp_path):
    links = (
        {f"fan{n}": "step0" for n in range(300)}
        | {f"step{n}": f"step{n + 1}" for n in range(12)}
        | {"step12": "step11"}
    )
    meta = [
        {"asin": source, "related": {"also_bought": [target]}}
        for source, target in links.items()
    ]
    assert_solves_pagerank(spark, write_database(tmp_path, meta=meta))


@pytest.mark.parametrize("shop", ["small_shop", "unruly_shop"])
def test_product_families_match_breadth_first_search(spark, request, shop):
    database = request.getfixturevalue(shop)
    links = read_links(spark, database, "bought_together")
    review_counts = Counter(
        row.asin
        for row in read_collection(spark, database, "reviews").select("asin").collect()
    )
    expected = [
        (
            asin,
            members[0],
            len(members),
            sum(review_counts[member] for member in members),
        )
        for members in find_reference_components(
            links, [(a, b) for a, targets in links.items() for b in targets]
        )
        for asin in members
    ]
    assert_same_rows(
        rows(product_links.bought_together_families(spark, database)), expected
    )


def test_connected_components_spanning_multiple_partitions(spark, as_if_large):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(2_000)]
    star = [(3_000, n) for n in range(3_001, 5_000)]
    random_edges = [
        (rng.randrange(6_000, 8_000), rng.randrange(8_000, 9_000)) for _ in range(1_200)
    ]
    edges = chain + star + random_edges
    edges_df = spark.createDataFrame(
        [*edges, (-1, -1), (None, 5)], "a bigint, b bigint"
    )
    components = defaultdict(list)
    for node, component in sorted(
        rows(connected_components(edges_df, edges_in_memory=500))
    ):
        components[component].append(node)
    assert sorted(components.values()) == find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
