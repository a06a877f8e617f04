"""Tests that the as-of join matches a brute-force search over all versions."""

from __future__ import annotations

import random

import pytest

from cardsieve import schemas
from cardsieve.operators.facts import Facts
from cardsieve.operators.linking import dated, build_terminal_timeline
from cardsieve.operators.timeline import Timeline
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_df, make_transaction, version

VERSION_SCHEMA = {
    "key": "string",
    "span_start": "int",
    "span_stop": "int",
    "state": "int",
}
FACT_SCHEMA = {"trans_id": "string", "key": "string", "trans_date": "int"}


@pytest.mark.parametrize(
    ("session", "most"), [("spark", 256), ("spark", 24), ("crowded", 50)]
)
def test_as_of_join_selects_latest_valid_version(request, session, most):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    versions = [
        (key, start, start + rng.choice([-1, 0, 1, 2, 5, 60]), start)
        for key, count in (("busy", 100), ("quiet", 3))
        for start in rng.sample(range(300), count)
    ]
    facts = [
        (f"{key}{time}", key, time)
        for key in ("busy", "quiet", None)
        for time in range(-1, 370)
    ]
    expected = [
        (
            *fact,
            max(
                (
                    start
                    for key, start, stop, _ in versions
                    if key == fact[1] and start <= fact[2] < stop
                ),
                default=None,
            ),
        )
        for fact in facts
    ]

    timeline = Timeline.of_versions(
        make_df(spark, VERSION_SCHEMA, 2 * versions), "key", 100, most
    )
    assert_same_rows(
        timeline.attach(Facts(make_df(spark, FACT_SCHEMA, facts))).rows, expected
    )


@pytest.mark.parametrize(
    ("options", "cities"),
    [
        ({}, ["Alder", None, "Birch"]),
        ({"half_open": True}, ["Alder", "Alder", "Birch"]),
        ({"include_deleted": False}, ["Alder", None, None]),
    ],
)
def test_as_of_join_handles_end_boundary_and_deleted_versions(spark, options, cities):
    history = [
        version("t", "Alder", end=at("23:59:59")),
        version("t", "Birch", at("00:00", 2), deleted=1),
    ]
    times = [at("23:59:59"), at("23:59:59.500000"), at("00:00", 2)]
    transactions_df = make_df(
        spark,
        schemas.TRANSACTION,
        [make_transaction(str(t), t, terminal="t") for t in times],
    )
    versions_df = make_df(spark, schemas.TERMINAL_VERSION, history)
    joined_df = (
        build_terminal_timeline(versions_df, "terminal_city", **options)
        .attach(dated(transactions_df))
        .rows
    )
    assert_same_rows(
        joined_df.select("trans_date", "terminal_city"), zip(times, cities)
    )
