"""Tests for the graph operators, using a pure Python breadth-first search as the reference."""

from __future__ import annotations

import random

import pytest

from cardsieve.analytics.networks import find_fraud_rings
from cardsieve.operators import graph
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_df, make_transaction, make_small_bank

EDGE_SCHEMA = {"a": "string", "b": "string"}


def compute_expected_distances(edges, source) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in {
            endpoint for edge in edges if node in edge for endpoint in edge
        } - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def compute_expected_components(edges) -> dict:
    return {
        node: min(compute_expected_distances(edges, node))
        for a, b in edges
        if a != b
        for node in (a, b)
    }


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    """Return an edge list with a long chain, a star, a self-loop and some random edges."""
    rng = random.Random(11)
    chain_nodes = [f"c{i}" for i in rng.sample(range(50), 50)]
    star_edges = [("z", f"s{i}") for i in range(30)]
    random_edges = [
        (f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(35)
    ]
    return [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        ("loop", "loop"),
        *random_edges,
    ]


@pytest.fixture(params=["spark", "crowded"])
def session(request):
    """Provide each Spark session. With `crowded`, the chain does not fit in one graph partition."""
    return request.getfixturevalue(request.param)


def test_connected_components(session, edges):
    components_df = graph.connected_components(make_df(session, EDGE_SCHEMA, edges))
    assert_same_rows(components_df, compute_expected_components(edges).items())


def test_find_nearest_sources(session, edges):
    sources = [edges[0][0], edges[20][0], "s1", "s2", "r1", "alone"]
    expected = {}
    for source in sources:
        for node, distance in compute_expected_distances(edges, source).items():
            expected[node] = min(
                expected.get(node, (distance, source)), (distance, source)
            )
    sources_df = make_df(
        session, {"node": "string", "source": "string"}, list(zip(sources, sources))
    )
    nearest_df = graph.find_nearest_sources(
        make_df(session, EDGE_SCHEMA, edges), sources_df
    )
    assert_same_rows(
        nearest_df, [(node, *nearest) for node, nearest in expected.items()]
    )


def test_find_nearest_sources_handles_long_chain(spark):
    chain_df = spark.range(5000).selectExpr("string(id) AS a", "string(id + 1) AS b")
    nearest_df = graph.find_nearest_sources(
        chain_df, spark.sql("SELECT '0' AS node, 'start' AS source")
    )
    assert_same_rows(nearest_df, [(str(i), i, "start") for i in range(5001)])


def make_card_transactions(card: str, *visits: tuple[str, str]) -> list:
    return [
        make_transaction(f"{card} {time}", at(time), card, terminal)
        for time, terminal in visits
    ]


def test_fraud_ring_requires_hits_and_repeated_cooccurrence(spark):
    rows = [
        *make_card_transactions("good", ("10:00", "alder"), ("10:50", "birch")),
        *make_card_transactions("ended", ("10:05", "alder"), ("11:05", "birch")),
        *make_card_transactions("banned", ("10:10", "alder"), ("10:55", "removed")),
        *make_card_transactions("expired", ("10:02", "alder"), ("11:06", "birch")),
    ]
    bank = make_small_bank(spark, 2 * rows)
    rings_df = find_fraud_rings(bank).select(
        "ring_id", "account", "ring_size", "meetings"
    )
    assert_same_rows(rings_df, [("a1", "a1", 2, 2), ("a1", "a4", 2, 2)])
    assert find_fraud_rings(bank, least_share=1.5).isEmpty()


def test_fraud_ring_is_detected_despite_interleaved_flagged_account(session):
    interleaved_visits = [(f"10:{minute}", "alder") for minute in range(11, 40)]
    rows = [
        *make_card_transactions("good", ("10:10", "alder"), ("10:50", "birch")),
        *make_card_transactions("banned", *interleaved_visits, ("10:55", "removed")),
        *make_card_transactions("ended", ("10:40", "alder"), ("10:50", "birch")),
    ]
    rings_df = find_fraud_rings(make_small_bank(session, rows)).select(
        "account", "first_meeting_dt", "last_meeting_dt"
    )
    assert_same_rows(
        rings_df, [(account, at("10:40"), at("10:50")) for account in ("a1", "a4")]
    )


def test_three_account_ring_is_detected_when_visit_order_changes(spark):
    rows = [
        *make_card_transactions("good", ("10:00", "alder"), ("10:52", "birch")),
        *make_card_transactions("ended", ("10:01", "alder"), ("10:50", "birch")),
        *make_card_transactions("banned", ("10:02", "alder"), ("10:51", "birch")),
    ]
    rings_df = find_fraud_rings(make_small_bank(spark, rows)).select(
        "account", "ring_size", "partners", "meetings"
    )
    assert_same_rows(rings_df, [(account, 3, 2, 4) for account in ("a1", "a3", "a4")])
