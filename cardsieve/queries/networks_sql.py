"""DuckDB SQL equivalents of the queries in `networks`."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql

_CONNECTED_CLIENTS = """
held AS (
    SELECT client_id, kind, value
    FROM stg_clients UNPIVOT (value FOR kind IN (passport_num, phone)) WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
),
links AS (SELECT a.client_id, b.client_id AS other FROM held a JOIN held b USING (kind, value)),
banned AS (SELECT client_id FROM stg_clients SEMI JOIN dwh_blacklist USING (passport_num)),
connected AS (
    SELECT client_id AS origin, client_id FROM stg_clients
    UNION SELECT origin, other FROM connected JOIN links USING (client_id)
)"""

LINKED_CLIENT_GROUPS = f"""
WITH RECURSIVE {_CONNECTED_CLIENTS}
SELECT client_id, min(origin) AS group_id, count(*) AS group_size,
    count(*) FILTER (origin IN (FROM banned)) AS banned_clients
FROM connected GROUP BY client_id
"""

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_CONNECTED_CLIENTS},
walks AS (
    SELECT client_id, 0 AS distance, client_id AS source, count(*) AS longest
    FROM banned JOIN connected USING (client_id) GROUP BY client_id
    UNION
    SELECT other, distance + 1, source, longest FROM walks JOIN links USING (client_id)
    WHERE distance < longest
)
SELECT client_id, distance, source AS nearest_banned FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY distance, source) = 1
"""

FRAUD_RISK_PROPAGATION = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT account, terminal, sequence_hit FROM {sql.CHECKED_OPERATIONS}),
edges AS (
    SELECT DISTINCT unnest([['account', account], ['terminal', terminal]]) AS node,
        unnest([['terminal', terminal], ['account', account]]) AS neighbour
    FROM uses WHERE account IS NOT NULL AND terminal IS NOT NULL
),
nodes AS (
    SELECT node, count(*) AS degree,
        (node[1] = 'account' AND node[2] IN (SELECT account FROM uses WHERE sequence_hit))::DOUBLE
            AS base
    FROM edges GROUP BY node
),
scores AS (
    SELECT 0 AS step, node, degree, base AS score FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.15 * n.base + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN edges e ON e.node = s.node JOIN nodes n ON n.node = e.neighbour
    WHERE step < 10 GROUP BY step, n.node, n.degree, n.base
)
SELECT node[1] AS node_type, node[2] AS node_id, degree, score FROM scores WHERE step = 10
"""

FRAUD_RING_DETECTION = f"""
WITH RECURSIVE visits AS (
    SELECT account, terminal, trans_date, count(terminal) OVER own AS operations
    FROM {sql.CHECKED_OPERATIONS} WINDOW own AS (PARTITION BY account)
    QUALIFY bool_or(sequence_hit) OVER own AND terminal IS NOT NULL
),
meetings AS (
    SELECT x.account AS a, y.account AS b, terminal, greatest(x.trans_date, y.trans_date) AS met_at,
        greatest(x.operations, y.operations) AS operations
    FROM visits x JOIN visits y USING (terminal)
    WHERE a <> b AND met_at <= least(x.trans_date, y.trans_date) + INTERVAL 30 MINUTE
),
partners AS (
    SELECT a, b, count(DISTINCT (terminal, met_at::DATE)) AS met,
        min(met_at) AS first_met, max(met_at) AS last_met
    FROM meetings GROUP BY a, b
    HAVING met >= 2 AND met >= 0.01::DOUBLE * max(operations)
),
connected AS (
    SELECT a AS origin, a FROM partners UNION SELECT origin, b FROM connected JOIN partners USING (a)
)
SELECT a AS account, ring_id, ring_size, count(*) AS partners, sum(met)::BIGINT AS meetings,
    min(first_met) AS first_meeting_dt, max(last_met) AS last_meeting_dt
FROM partners
JOIN (SELECT a, min(origin) AS ring_id, count(*) AS ring_size FROM connected GROUP BY a) USING (a)
GROUP BY ALL
"""
