"""DuckDB SQL equivalents of the queries in `reports` that do not read landing files."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql
from cardsieve.queries.dimensions_sql import REPAIRED_HISTORY

_RUN_TIME = "TIMESTAMP '2021-03-04 06:00:00'"

LOADED_HITS = sql.hits(
    sql.linked(sql.loaded_transactions(), sql.loaded_history()), sql.loaded_blacklist()
)


def build_period_report_query(
    start: str, end: str, hits: str, transactions: str
) -> str:
    """Build the report query for a configured period from date `start` to `end` (exclusive)."""
    last_day = f"(SELECT max(trans_date)::DATE FROM {transactions})"
    return f"""
        SELECT {sql.EVENT_COLUMNS}, {_RUN_TIME} AS report_dt FROM {hits}
        WHERE client_id IS NOT NULL AND CASE WHEN DATE '{start}' <= {last_day}
            THEN trans_date >= DATE '{start}' AND trans_date < DATE '{end}'
            ELSE trans_date >= {last_day} END
    """


FRAUD_REPORT_RUN = build_period_report_query(
    "2021-01-01", "2021-03-04", sql.HITS, "dwh_transactions"
)

LAST_DAY_REPORT = f"""
SELECT {sql.EVENT_COLUMNS}, {_RUN_TIME} AS report_dt FROM {sql.HITS}
WHERE client_id IS NOT NULL AND trans_date >= (SELECT max(trans_date)::DATE FROM dwh_transactions)
"""

FRAUD_LEDGER = f"SELECT trans_id, trans_date, fraud_type_id FROM {sql.HITS}"

LEDGER_INCREMENT = f"""
SELECT trans_id, fraud_type_id, trans_date, min(create_dt) AS create_dt
FROM (
    SELECT trans_id, fraud_type_id, trans_date, DATE '2021-02-22' AS create_dt FROM {sql.HITS}
    UNION ALL SELECT trans_id, fraud_type_id, trans_date, DATE '2021-03-01' FROM {LOADED_HITS}
) GROUP BY ALL
"""

# Each run gets its own copy of the tables, isolated by prefixing every key with the run date.
_RUN_TRANSACTIONS = f"""(
    SELECT t.* REPLACE (
        run_day || trans_id AS trans_id, run_day || card_num AS card_num,
        run_day || terminal AS terminal
    ), run_day, max(trans_date::DATE) OVER (PARTITION BY run_day) AS period
    FROM runs, LATERAL {sql.loaded_transactions("file_date <= run_day")} t
)"""


def _replicate_per_run(table: str, *keys: str) -> str:
    prefixed_keys = ", ".join(f"run_day || {key} AS {key}" for key in keys)
    return f"(SELECT t.* REPLACE ({prefixed_keys}) FROM runs, LATERAL (FROM {table}) t)"


_RUN_HITS = sql.hits(
    sql.linked(
        "run_transactions",
        _replicate_per_run(sql.loaded_history("file_date <= run_day"), "terminal_id"),
        _replicate_per_run("stg_cards", "card_num", "account"),
        _replicate_per_run("stg_accounts", "account", "client"),
        _replicate_per_run("stg_clients", "client_id", "passport_num"),
    ),
    _replicate_per_run(sql.loaded_blacklist("file_date <= run_day"), "passport_num"),
)

CATCH_UP_BACKLOG = f"""
WITH runs AS (SELECT DISTINCT file_date AS run_day FROM txn_feed),
run_transactions AS {_RUN_TRANSACTIONS},
ledger AS (
    SELECT DISTINCT trans_id[11:], fraud_type_id, trans_date, period,
        passport_num[11:] AS passport_num, fio, phone
    FROM {_RUN_HITS} WHERE client_id IS NOT NULL AND trans_date::DATE = period
)
SELECT {sql.EVENT_COLUMNS}, last_run + INTERVAL 30 HOUR AS report_dt
FROM ledger JOIN (SELECT period, max(run_day) AS last_run FROM run_transactions GROUP BY period)
    USING (period)
"""

_IN_WINDOW = (
    "(trans_date >= '2021-02-08 12:00:00' AND trans_date < '2021-02-15 12:00:00')"
)

REBUILD_REPORT_WINDOW = f"""
WITH recorded AS {sql.HITS},
relinked AS {sql.linked(clients=sql.UPSERTED_CLIENTS)},
ledger AS (
    SELECT trans_id, fraud_type_id FROM recorded
    UNION SELECT trans_id, fraud_type_id FROM {sql.hits("relinked")}
)
SELECT {sql.EVENT_COLUMNS}, TIMESTAMP '2021-02-22 06:00:00' AS report_dt
FROM recorded WHERE client_id IS NOT NULL AND NOT {_IN_WINDOW}
UNION ALL
SELECT {sql.EVENT_COLUMNS}, {_RUN_TIME}
FROM ledger JOIN relinked USING (trans_id) WHERE client_id IS NOT NULL AND {_IN_WINDOW}
"""

REFRESH_REPORT_DAYS = f"""
WITH ledger AS (
    SELECT trans_id, fraud_type_id,
        max(create_dt) OVER (PARTITION BY trans_date::DATE) + INTERVAL 6 HOUR AS report_dt
    FROM ({LEDGER_INCREMENT})
)
SELECT {sql.EVENT_COLUMNS}, report_dt
FROM ledger JOIN {sql.linked(sql.loaded_transactions())} USING (trans_id) WHERE client_id IS NOT NULL
"""

WAREHOUSE_MAINTENANCE_RUN = f"""
WITH repaired AS {REPAIRED_HISTORY},
judged_before AS {sql.CHECKED_OPERATIONS},
judged_after AS {sql.with_fraud_checks(sql.linked(history="repaired"))}
SELECT a.trans_date::DATE AS trans_day, count(*) AS operations,
    count(*) FILTER (a.city IS DISTINCT FROM b.city) AS relocated,
    sum(list_unique(a.types || b.types) - len(b.types))::BIGINT AS hits_added,
    sum(list_unique(a.types || b.types) - len(a.types))::BIGINT AS hits_lapsed,
    sum(if(a.client_id IS NULL, 0, list_unique(a.types || b.types)))::BIGINT AS report_rows,
    if(hits_added > 0, report_rows, 0) AS rebuilt_rows
FROM judged_after a JOIN judged_before b USING (trans_id) GROUP BY 1
"""
