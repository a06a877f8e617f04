"""DuckDB SQL equivalents of the `audits` queries."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql

_TRANSACTION_PAYLOAD = (
    "struct_pack(trans_date, amt, card_num, oper_type, oper_result, terminal)"
)

RECONCILE_TRANSACTION_FEED = f"""
WITH kept AS (
    SELECT trans_id, {_TRANSACTION_PAYLOAD} AS content, NULL AS added_row FROM dwh_transactions
    UNION SELECT trans_id, {_TRANSACTION_PAYLOAD}, row_id FROM {sql.ADDED_TRANSACTIONS}
),
classes AS (
    SELECT *,
        CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN row_id = added_row THEN 'added'
            WHEN {_TRANSACTION_PAYLOAD} IS NOT DISTINCT FROM content THEN 'repeated' ELSE 'conflicting' END AS class
    FROM {sql.CONFORMED_TRANSACTIONS} LEFT JOIN kept USING (trans_id)
)
SELECT file_date, count(*) AS delivered,
    count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'added') AS added,
    count(*) FILTER (class = 'repeated') AS repeated,
    count(*) FILTER (class = 'conflicting') AS conflicting,
    count(*) FILTER (class = 'added' AND trans_date < file_date) AS late,
    {sql.sum_amount("class = 'added'")} AS added_amt
FROM classes GROUP BY file_date
"""

BLACKLIST_FEED_AUDIT = f"""
WITH entries AS (
    SELECT file_date, passport_num, first(entry_dt ORDER BY row_id) AS entry_dt
    FROM {sql.CONFORMED_BLACKLIST} WHERE reject_reason IS NULL GROUP BY ALL
),
lists AS (
    SELECT file_date,
        lag(file_date) OVER (PARTITION BY last_day(file_date) ORDER BY file_date) AS previous_file_date
    FROM (SELECT DISTINCT file_date FROM entries)
)
SELECT l.file_date, b.passport_num, if(a.passport_num IS NULL, 'dropped', 'redated') AS issue,
    previous_file_date, b.entry_dt AS previous_entry_dt, a.entry_dt
FROM lists l JOIN entries b ON b.file_date = l.previous_file_date
LEFT JOIN entries a ON a.file_date = l.file_date AND a.passport_num = b.passport_num
WHERE a.passport_num IS NULL OR a.entry_dt IS DISTINCT FROM b.entry_dt
"""

BLACKLIST_NEAR_MATCHES = r"""
WITH unlisted AS (
    SELECT client_id, passport_num, regexp_replace(passport_num, '\D', '', 'g') AS digits
    FROM stg_clients ANTI JOIN dwh_blacklist USING (passport_num)
),
listed AS (
    SELECT passport_num, regexp_replace(passport_num, '\D', '', 'g') AS digits,
        min(entry_dt) AS entry_dt
    FROM dwh_blacklist GROUP BY passport_num
)
SELECT client_id, l.passport_num AS listed_passport, u.passport_num,
    hamming(rpad(u.digits, 10, ' '), rpad(l.digits, 10, ' '))::INT AS differing_digits, entry_dt
FROM unlisted u JOIN listed l ON len(u.digits) = len(l.digits)
WHERE len(u.digits) = 10 AND differing_digits <= 1
"""

TERMINAL_HISTORY_AUDIT = f"""
WITH versions AS (
    SELECT *, count(*) AS copies, row({sql.TERMINAL_STATE}, deleted_flg) AS state
    FROM dwh_terminals_hist GROUP BY ALL
),
judged AS (
    SELECT terminal_id, effective_from,
        copies > 1 AS repeated,
        effective_to < effective_from AS inverted,
        effective_to >= lead(effective_from) OVER in_time AS overlap,
        effective_to + INTERVAL 1 SECOND < lead(effective_from) OVER in_time AS gap,
        lead(effective_from) OVER in_time IS NULL AND effective_to <> {sql.OPEN_END} AS not_open,
        state IS NOT DISTINCT FROM lag(state) OVER in_time AS unchanged
    FROM versions WINDOW in_time AS (PARTITION BY terminal_id ORDER BY effective_from)
)
SELECT terminal_id, effective_from, issue
FROM judged UNPIVOT (applies FOR issue IN (repeated, inverted, overlap, gap, not_open, unchanged))
WHERE applies
"""

UNLINKED_OPERATIONS = f"""
WITH faults AS (
    SELECT trans_date, unnest([
        CASE WHEN NOT card_known THEN ['no_card', card_num]
            WHEN NOT account_known THEN ['no_account', account]
            WHEN client_id IS NULL THEN ['no_client', client] END,
        CASE WHEN NOT EXISTS (FROM dwh_terminals_hist WHERE terminal_id = terminal)
                THEN ['no_terminal', terminal]
            WHEN effective_from IS NULL THEN ['no_version', terminal]
            WHEN deleted_flg = 1 THEN ['deleted_terminal', terminal] END
    ]) AS fault
    FROM {sql.LINKED_OPERATIONS}
)
SELECT fault[1] AS issue, fault[2] AS key_value, count(*) AS operations,
    min(trans_date) AS first_trans_date, max(trans_date) AS last_trans_date
FROM faults WHERE fault IS NOT NULL GROUP BY ALL
"""

TRANSACTION_FEED_DRIFT = f"""
WITH baseline AS (SELECT DISTINCT * FROM dwh_transactions),
ranked AS (
    SELECT amt, count(*) OVER (ORDER BY amt) AS through, count(*) OVER () AS total
    FROM baseline WHERE amt IS NOT NULL
),
deciles AS (SELECT min(amt) AS cut FROM ranked JOIN range(1, 10) AS t (k) ON 10 * through >= k * total GROUP BY k),
binned AS (
    SELECT file_date, unnest(['oper_type', 'oper_result', 'terminal', 'hour', 'amount']) AS feature,
        unnest([
            oper_type, oper_result, terminal, hour(trans_date)::TEXT,
            if(amt IS NULL, NULL, (SELECT count(*) FROM deciles WHERE cut < amt))::TEXT
        ]) AS bin
    FROM (FROM baseline UNION ALL BY NAME FROM {sql.CONFORMED_TRANSACTIONS} WHERE reject_reason IS NULL)
),
sides AS (
    SELECT day AS file_date, feature, count(file_date) AS delivered, count(*) - count(file_date) AS stored,
        sum(delivered) OVER (PARTITION BY day, feature) AS feed_rows
    FROM binned JOIN (SELECT DISTINCT file_date AS day FROM binned) ON coalesce(file_date, day) = day
    GROUP BY day, feature, bin
)
SELECT file_date, feature, feed_rows::BIGINT AS feed_rows, sum(if(stored = 0, delivered, 0))::BIGINT AS unseen_rows,
    sum(abs(delivered / feed_rows - stored / (SELECT count(*) FROM baseline))) / 2 AS distance
FROM sides WHERE EXISTS (FROM baseline) GROUP BY file_date, feature, feed_rows
"""
