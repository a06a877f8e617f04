"""DuckDB reference SQL for the `dimensions` queries."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql

LOAD_TERMINAL_SNAPSHOTS = sql.cast_effective_to_as_string(sql.loaded_history())

TERMINAL_SNAPSHOT_DIFF = f"""
WITH newest AS (SELECT * FROM {sql.DEDUPLICATED_SNAPSHOTS} QUALIFY file_date = max(file_date) OVER ())
SELECT terminal_id,
    CASE WHEN c.state IS NULL THEN 'new' WHEN n.state IS NULL THEN 'deleted' ELSE 'changed' END
        AS change,
    unnest(coalesce(n.state, c.state))
FROM newest n FULL JOIN {sql.CURRENT_TERMINALS} c USING (terminal_id)
WHERE n.state IS DISTINCT FROM if(deleted_flg = 1, NULL, c.state) AND EXISTS (FROM newest)
"""

TERMINAL_HISTORY_BACKFILL = sql.cast_effective_to_as_string(
    sql.terminal_versions(
        sql.DEDUPLICATED_SNAPSHOTS,
        f"(SELECT list(DISTINCT file_date) FROM {sql.DEDUPLICATED_SNAPSHOTS})",
    )
)

REPAIRED_HISTORY = f"""(
WITH late AS (SELECT * FROM {sql.DEDUPLICATED_SNAPSHOTS} WHERE {sql.IS_STALE}),
calendar AS (
    SELECT generate_series(min(file_date), max(file_date) + 1, INTERVAL 1 DAY)::DATE[] AS days
    FROM (SELECT file_date FROM late UNION SELECT effective_from::DATE FROM dwh_terminals_hist)
),
stored AS (
    SELECT * FROM (SELECT *, unnest((FROM calendar)) AS file_date FROM dwh_terminals_hist)
    WHERE effective_from::DATE <= file_date AND file_date NOT IN (SELECT file_date FROM late)
    QUALIFY row_number() OVER (PARTITION BY terminal_id, file_date ORDER BY effective_from DESC) = 1
),
listings AS (
    SELECT * FROM late UNION ALL
    SELECT terminal_id, file_date, {sql.TERMINAL_STATE} FROM stored WHERE deleted_flg <> 1
)
FROM {sql.terminal_versions("listings", "(FROM calendar)")}
)"""

LATE_SNAPSHOT_REPAIR = sql.cast_effective_to_as_string(REPAIRED_HISTORY)

TERMINALS_AS_OF = """
SELECT as_of, terminal_id, terminal_type, terminal_city, terminal_address, effective_from
FROM dwh_terminals_hist
JOIN unnest(['2021-01-15 12:00:00', '2021-02-10 23:59:59', '2021-02-21']::TIMESTAMP[]) AS m (as_of)
    ON as_of BETWEEN effective_from AND effective_to
QUALIFY row_number() OVER (PARTITION BY as_of, terminal_id ORDER BY effective_from DESC) = 1
    AND deleted_flg <> 1
"""

UPSERT_CLIENTS = f"SELECT * FROM {sql.UPSERTED_CLIENTS}"

UPSERT_CARDS_AND_ACCOUNTS = f"""
SELECT card_num, account, c.create_dt AS card_create_dt, c.update_dt AS card_update_dt,
    valid_to, client, a.create_dt AS account_create_dt, a.update_dt AS account_update_dt
FROM {sql.UPSERTED_CARDS} c LEFT JOIN {sql.UPSERTED_ACCOUNTS} a USING (account)
"""

ACCOUNT_HISTORY = f"""
WITH states AS (
    SELECT account, valid_to, client, NULL::TIMESTAMP AS effective_from FROM stg_accounts
    UNION ALL
    SELECT unnest(new_account), date_trunc('second', changed_at)
    FROM master_updates WHERE new_account.account IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY new_account.account, date_trunc('second', changed_at)
        ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY struct_pack(valid_to, client) IS DISTINCT FROM lag(struct_pack(valid_to, client))
        OVER (PARTITION BY account ORDER BY effective_from NULLS FIRST)
),
versions AS (
    SELECT account, (row_number() OVER in_time)::INT AS version_no, valid_to, client, effective_from,
        coalesce(lead(effective_from) OVER in_time - INTERVAL 1 SECOND, {sql.OPEN_END}) AS effective_to
    FROM starts WINDOW in_time AS (PARTITION BY account ORDER BY effective_from NULLS FIRST)
)
{sql.cast_effective_to_as_string("versions")}
"""

ENRICH_TRANSACTIONS = f"""
SELECT trans_id, trans_date, amt, account, valid_to, client_id, passport_num,
    terminal_type, city AS terminal_city, deleted_flg, effective_from
FROM {sql.LINKED_OPERATIONS}
"""
