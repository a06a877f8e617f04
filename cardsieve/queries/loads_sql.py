"""DuckDB SQL equivalents of the queries in `loads`."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql

CONFORM_TRANSACTIONS = f"SELECT * EXCLUDE (file_date) FROM {sql.CONFORMED_TRANSACTIONS}"

CONFORM_BLACKLIST = f"SELECT * FROM {sql.CONFORMED_BLACKLIST}"

CONFORM_TERMINALS = """
SELECT *, if(trim(terminal_id, ' ') <> '', NULL, 'no_id') AS reject_reason FROM terminal_feed
"""

LOAD_TRANSACTIONS = f"""
SELECT * EXCLUDE (row_id, file_date), file_date FROM {sql.ADDED_TRANSACTIONS}
"""

LOAD_BLACKLIST = (
    f"SELECT passport_num, entry_dt, file_date FROM {sql.ADDED_BLACKLIST_ENTRIES}"
)

QUARANTINE_SUMMARY = f"""
SELECT feed, file_date, reason, count(*) AS entries
FROM (
    SELECT 'transactions', file_date, reject_reason FROM {sql.CONFORMED_TRANSACTIONS}
    UNION ALL SELECT 'passport_blacklist', file_date, reject_reason FROM {sql.CONFORMED_BLACKLIST}
    UNION ALL SELECT 'terminals', file_date, reject_reason FROM ({CONFORM_TERMINALS})
    UNION ALL SELECT DISTINCT 'terminals', file_date, 'stale' FROM terminal_feed WHERE {sql.IS_STALE}
) AS turned_away (feed, file_date, reason)
WHERE reason IS NOT NULL GROUP BY ALL
"""

COMPACT_TRANSACTIONS = f"""
SELECT trans_date::DATE AS trans_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    {sql.sum_amount("true")} AS total_amt, min(trans_id) AS min_trans_id, max(trans_id) AS max_trans_id
FROM (SELECT *, count(*) AS copies FROM dwh_transactions GROUP BY ALL) GROUP BY ALL
"""
