"""DuckDB SQL for the expected output of the queries in `streams` once all rows have arrived."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql
from cardsieve.queries.detection_sql import AMOUNT_PROBING_HITS, CITY_CHANGE_HITS
from cardsieve.queries.dimensions_sql import LOAD_TERMINAL_SNAPSHOTS

STREAM_FRAUD_REPORT = f"""
SELECT trans_id, event_type, event_dt, passport, fio, phone
FROM (
    SELECT trans_id, {sql.EVENT_COLUMNS}
    FROM {sql.hits(sql.linked(sql.loaded_transactions()))} WHERE client_id IS NOT NULL
) ANTI JOIN dwh_transactions USING (trans_id)
"""

STREAM_DOCUMENT_ALERTS = f"""
SELECT trans_id, reason, trans_date, account, client_id
FROM {sql.CHECKED_OPERATIONS}
UNPIVOT (applies FOR reason IN (passport_expired, passport_blocked, contract_expired))
WHERE applies
"""

STREAM_CITY_CHANGE = f"SELECT * EXCLUDE (previous_trans_date) FROM ({CITY_CHANGE_HITS})"

STREAM_AMOUNT_PROBING = (
    f"SELECT * EXCLUDE (first_amt, second_amt) FROM ({AMOUNT_PROBING_HITS})"
)

STREAM_BLACKLIST_ALERTS = f"""
SELECT trans_id, trans_date, client_id, passport_num, entry_dt
FROM {sql.LINKED_OPERATIONS} JOIN {sql.ADDED_BLACKLIST_ENTRIES} USING (passport_num)
"""

STREAM_REJECT_BURSTS = f"""
SELECT card_num, time_bucket(INTERVAL 5 MINUTE, trans_date) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 20 MINUTE AS window_end,
    count(*) AS rejects, max(amt) AS max_amt, min(amt) AS min_amt
FROM (SELECT *, unnest([0, 5, 10, 15]) AS earlier FROM {sql.OPERATIONS})
WHERE card_num IS NOT NULL AND oper_result = 'REJECT'
GROUP BY card_num, window_start HAVING rejects >= 3
"""

STREAM_CLIENT_UPDATES = f"""
WITH changed AS {sql.latest_changes("new_client", "client_id")}
SELECT * RENAME (change_id AS last_change_id, changed_at AS last_changed_at) FROM changed
UNION ALL BY NAME
SELECT * EXCLUDE (create_dt, update_dt) FROM stg_clients ANTI JOIN changed USING (client_id)
"""

STREAM_TERMINAL_HISTORY = LOAD_TERMINAL_SNAPSHOTS
