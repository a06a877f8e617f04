"""Entity resolution for client records that share a passport or phone number.

The graph's nodes are shared identifiers, and a client whose passport and phone are both shared
forms an edge. This avoids pairwise client joins and keeps most clients out of the graph iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if

from cardsieve.operators.graph import connected_components, find_nearest_sources
from cardsieve.operators.joins import join_summary
from cardsieve.operators.keyed import first_per_key
from cardsieve.operators.linking import with_blacklist_status
from cardsieve.scratch import materialize

# Identifiers shared by more clients than this are treated as placeholders, e.g. an office phone number.
MAX_CLIENTS_PER_IDENTIFIER = 20


def find_shared_identifiers(
    clients: DataFrame, max_clients: int = MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Return (client_id, node) rows for passports and phones shared by 2 to `max_clients` clients."""
    identifiers = (
        clients.selectExpr(
            "client_id",
            "stack(2, 'passport', passport_num, 'phone', phone) AS (kind, value)",
        )
        .where("value != ''")
        .select("client_id", concat_ws(":", "kind", "value").alias("node"))
    )
    shared_nodes = (
        identifiers.groupBy("node").count().where(col("count").between(2, max_clients))
    )
    return join_summary(identifiers, shared_nodes, "node", "left_semi")


def group_linked_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each client's group ID (its minimum client ID), group size and blacklisted member count."""
    shared_identifiers = materialize(find_shared_identifiers(clients))
    linked_clients = (
        shared_identifiers.join(
            connected_components(_build_identifier_edges(shared_identifiers)),
            "node",
            "left",
        )
        .select("client_id", coalesce("component", "node").alias("component"))
        .distinct()
    )
    members = (
        with_blacklist_status(clients, blacklist)
        .join(linked_clients, "client_id", "left")
        .select("client_id", "banned", "component")
    )
    groups = (
        members.where("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("client_id").alias("group_id"),
            count("*").alias("group_size"),
            count_if("banned").alias("banned_clients"),
        )
    )
    singletons = members.where("component IS NULL").selectExpr(
        "client_id",
        "client_id AS group_id",
        "1L AS group_size",
        "bigint(banned) AS banned_clients",
    )
    return (
        join_summary(linked_clients, groups, "component")
        .drop("component")
        .unionByName(singletons)
    )


def compute_blacklist_distances(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the nearest blacklisted client and hop count for each client on or linked to the blacklist."""
    shared_identifiers = materialize(find_shared_identifiers(clients))
    blacklisted = with_blacklist_status(clients, blacklist, "inner").selectExpr(
        "client_id", "0 AS distance", "client_id AS source"
    )
    sources = shared_identifiers.join(blacklisted, "client_id").select("node", "source")
    reachable = shared_identifiers.join(
        find_nearest_sources(_build_identifier_edges(shared_identifiers), sources),
        "node",
    ).selectExpr("client_id", "distance + 1 AS distance", "source")
    nearest = first_per_key(
        blacklisted.unionByName(reachable), ["client_id"], ["distance", "source"]
    )
    return nearest.withColumnRenamed("source", "nearest_banned")


def _build_identifier_edges(shared_identifiers: DataFrame) -> DataFrame:
    endpoints = shared_identifiers.groupBy("client_id").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    return endpoints.where("a != b").select("a", "b")
