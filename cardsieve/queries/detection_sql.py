"""DuckDB reference SQL for the `detection` queries."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql

PASSPORT_EXPIRED_HITS = f"""
SELECT trans_id, trans_date, client_id, passport_valid_to
FROM {sql.LINKED_OPERATIONS} WHERE trans_date::DATE > passport_valid_to
"""

PASSPORT_BLOCKED_HITS = f"""
SELECT trans_id, trans_date, client_id, passport_num, min(entry_dt) AS entry_dt
FROM {sql.LINKED_OPERATIONS} JOIN dwh_blacklist USING (passport_num) GROUP BY ALL
"""

CONTRACT_EXPIRED_HITS = f"""
SELECT trans_id, trans_date, account, valid_to FROM {sql.LINKED_OPERATIONS} WHERE trans_date::DATE > valid_to
"""

CITY_CHANGE_HITS = f"""
SELECT trans_id, trans_date, account, city, previous.trans_id AS previous_trans_id,
    previous.trans_date AS previous_trans_date, previous.city AS previous_city
FROM {sql.city_changes(sql.LINKED_OPERATIONS)}
"""

AMOUNT_PROBING_HITS = f"""
SELECT trans_id, trans_date, account, amt, back_2.trans_id AS first_trans_id,
    back_2.amt AS first_amt, back_1.amt AS second_amt
FROM {sql.probing_hits(sql.LINKED_OPERATIONS)}
"""

AMOUNT_PROBING_CHAINS = f"""
WITH RECURSIVE debits AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY trans_date, trans_id) AS place
    FROM {sql.LINKED_OPERATIONS} WHERE account IS NOT NULL AND {sql.IS_DEBIT}
),
chains AS (
    SELECT trans_id, trans_date, account, amt, 1 AS chain_length, trans_id AS first_trans_id,
        trans_date AS first_trans_date, amt AS first_amt, place
    FROM debits WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT c.trans_id, c.trans_date, c.account, c.amt, c.chain_length + 1,
        d.trans_id, d.trans_date, d.amt, d.place
    FROM chains c JOIN debits d ON d.account = c.account AND d.place = c.place - 1
    WHERE d.oper_result = 'REJECT' AND d.amt > c.first_amt
        AND c.trans_date <= d.trans_date + INTERVAL 20 MINUTE
)
SELECT * EXCLUDE (place) FROM chains WHERE chain_length >= 4
QUALIFY chain_length = max(chain_length) OVER (PARTITION BY trans_id)
"""

CLIENT_CITY_CONFLICTS = f"""
WITH visits AS (SELECT trans_id, trans_date, client_id, city FROM {sql.LINKED_OPERATIONS}),
others AS (
    SELECT v.*, o.city AS other_city
    FROM visits v JOIN (SELECT DISTINCT client_id, city FROM visits) o
        ON o.client_id = v.client_id AND o.city <> v.city
)
SELECT o.trans_id, o.trans_date, o.client_id, o.city,
    count(*)::INT AS other_cities, max(v.trans_date) AS last_conflict_dt
FROM others o ASOF JOIN visits v
    ON o.client_id = v.client_id AND o.other_city = v.city AND o.trans_date >= v.trans_date
WHERE o.trans_date <= v.trans_date + INTERVAL 60 MINUTE
GROUP BY ALL
"""

CONTRACT_EXPIRED_AS_KNOWN = f"""
WITH terms AS (
    SELECT account, valid_to, TIMESTAMP '-infinity' AS changed_at, 0 AS change_id FROM stg_accounts
    UNION ALL
    SELECT new_account.account, new_account.valid_to, changed_at, change_id FROM master_updates
),
known AS (
    SELECT trans_id, trans_date, account,
        last(t.valid_to ORDER BY changed_at, change_id) FILTER (changed_at <= trans_date) AS valid_to,
        last(t.valid_to ORDER BY changed_at, change_id) AS final_valid_to
    FROM {sql.LINKED_OPERATIONS} JOIN terms t USING (account) GROUP BY trans_id, trans_date, account
)
SELECT trans_id, trans_date, account, valid_to,
    coalesce(final_valid_to >= trans_date::DATE, true) AS renewed_later
FROM known WHERE trans_date::DATE > valid_to
"""

_SETTINGS = [
    (3, limit, 2, sql.city_changes("linked", limit)) for limit in (15, 30, 60, 120, 240)
] + [
    (4, limit, chain_length, sql.probing_hits("linked", limit, chain_length))
    for limit in (5, 10, 20, 40)
    for chain_length in (3, 4, 5)
]

RULE_THRESHOLD_SWEEP = f"WITH linked AS MATERIALIZED {sql.LINKED_OPERATIONS} " + " UNION ALL ".join(
    f"""
    SELECT {type_id} AS fraud_type_id, {limit} AS limit_minutes, {chain_length} AS chain_length,
        count(*) AS hits, count(DISTINCT account) AS accounts
    FROM {hits_query}
    """ for type_id, limit, chain_length, hits_query in _SETTINGS
)

_WITH_LATE_ROWS = sql.loaded_transactions(
    "trans_date <= (SELECT max(trans_date) FROM dwh_transactions)"
)

LATE_ARRIVAL_RESCAN = f"""
SELECT trans_id, fraud_type_id, trans_date, account, if(b.any_hit, 'lost', 'gained') AS change,
    trans_id NOT IN (SELECT trans_id FROM dwh_transactions) AS is_late
FROM {sql.HITS} b FULL JOIN {sql.hits(sql.linked(_WITH_LATE_ROWS))} a
    USING (trans_id, fraud_type_id, trans_date, account)
WHERE b.any_hit IS NULL OR a.any_hit IS NULL
"""

_RELINKED = sql.linked(
    cards=sql.UPSERTED_CARDS,
    accounts=sql.UPSERTED_ACCOUNTS,
    clients=sql.UPSERTED_CLIENTS,
)

MASTER_CHANGE_RESCAN = f"""
SELECT trans_id, fraud_type_id, trans_date, if(b.any_hit, 'lapsed', 'new') AS change
FROM {sql.HITS} b FULL JOIN {sql.hits(_RELINKED)} a USING (trans_id, fraud_type_id, trans_date)
WHERE b.any_hit IS NULL OR a.any_hit IS NULL
"""

BLACKLIST_RESCAN = f"""
SELECT client_id, p.passport_num, entry_dt, count(trans_id) AS operations,
    count(*) FILTER (NOT passport_expired) AS new_hits, {sql.sum_amount()} AS paid_amt,
    max(trans_date) AS last_trans_date
FROM stg_clients p JOIN {sql.ADDED_BLACKLIST_ENTRIES} USING (passport_num)
LEFT JOIN {sql.CHECKED_OPERATIONS} USING (client_id)
GROUP BY ALL
"""
