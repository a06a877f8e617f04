"""Shared DuckDB SQL fragments. Subqueries are parenthesized so that they can be composed.

They implement the rules in the most direct way, with plain windows and dense grids, to give
the tests a reference implementation that is independent of the distributed plans.
"""

from __future__ import annotations

OPEN_END = "TIMESTAMP '2999-12-31 23:59:59'"
IS_DEBIT = "oper_type IN ('PAYMENT', 'WITHDRAW')"
IS_PAYOUT = f"({IS_DEBIT} AND oper_result = 'SUCCESS')"
TERMINAL_STATE = "struct_pack(terminal_type, terminal_city, terminal_address)"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def sum_amount(condition: str = IS_PAYOUT) -> str:
    return f"coalesce(sum(amt) FILTER ({condition}), 0)::DECIMAL(24, 2)"


def operations(transactions: str = "dwh_transactions") -> str:
    return f"(SELECT DISTINCT * FROM {transactions} WHERE trans_date IS NOT NULL)"


def linked(
    transactions: str = "dwh_transactions",
    history: str = "dwh_terminals_hist",
    cards: str = "stg_cards",
    accounts: str = "stg_accounts",
    clients: str = "stg_clients",
) -> str:
    """Join each operation to its card, account, client and terminal version."""
    return f"""(
        SELECT o.*, c.card_num IS NOT NULL AS card_known, a.account IS NOT NULL AS account_known,
            c.account, a.valid_to, a.client, p.client_id, p.passport_num, p.passport_valid_to,
            p.phone, concat_ws(' ', p.last_name, p.first_name, p.patronymic) AS fio,
            h.terminal_type, h.terminal_city AS city, h.deleted_flg, h.effective_from
        FROM {operations(transactions)} o
        LEFT JOIN {cards} c ON c.card_num = o.card_num
        LEFT JOIN {accounts} a ON a.account = c.account
        LEFT JOIN {clients} p ON p.client_id = a.client
        LEFT JOIN {history} h
            ON h.terminal_id = o.terminal AND o.trans_date BETWEEN h.effective_from AND h.effective_to
        QUALIFY row_number() OVER (PARTITION BY o.trans_id ORDER BY h.effective_from DESC) = 1
    )"""


def moves(source: str) -> str:
    """Select linked operations whose city differs from that of the account's `previous` one."""
    return f"""(
        SELECT * FROM (
            SELECT *, lag(struct_pack(trans_id, trans_date, city))
                OVER (PARTITION BY account ORDER BY trans_date, trans_id) AS previous
            FROM {source} WHERE account IS NOT NULL AND effective_from IS NOT NULL
        ) WHERE city <> previous.city
    )"""


def city_changes(source: str, limit_minutes: int = 60) -> str:
    return f"""(
        SELECT * FROM {moves(source)}
        WHERE trans_date <= previous.trans_date + INTERVAL {limit_minutes} MINUTE
    )"""


def probing_hits(source: str, limit_minutes: int = 20, chain_length: int = 3) -> str:
    """Select linked debits that end a probing chain, with the preceding debits as `back_1` etc."""
    debit_struct = "struct_pack(trans_id, trans_date, amt, oper_result)"
    lag_columns = ", ".join(
        f"lag({debit_struct}, {n}) OVER in_time AS back_{n}"
        for n in range(chain_length)
    )
    has_decreasing_rejects = " AND ".join(
        f"back_{n}.oper_result = 'REJECT' AND back_{n}.amt > back_{n - 1}.amt"
        for n in range(1, chain_length)
    )
    return f"""(
        SELECT * FROM (
            SELECT *, {lag_columns} FROM {source} WHERE account IS NOT NULL AND {IS_DEBIT}
            WINDOW in_time AS (PARTITION BY account ORDER BY trans_date, trans_id)
        )
        WHERE oper_result = 'SUCCESS' AND {has_decreasing_rejects}
            AND trans_date <= back_{chain_length - 1}.trans_date + INTERVAL {limit_minutes} MINUTE
    )"""


def with_fraud_checks(source: str, blacklist: str = "dwh_blacklist") -> str:
    """Add the five check flags, fraud type ids (`types`) and two summary flags to linked operations."""
    return f"""(
        WITH judged AS (FROM {source}),
        checks AS (
            SELECT *,
                coalesce(trans_date::DATE > passport_valid_to, false) AS passport_expired,
                coalesce(passport_num IN (SELECT passport_num FROM {blacklist}), false)
                    AS passport_blocked,
                coalesce(trans_date::DATE > valid_to, false) AS contract_expired,
                trans_id IN (SELECT trans_id FROM {city_changes("judged")}) AS city_change,
                trans_id IN (SELECT trans_id FROM {probing_hits("judged")}) AS amount_probing
            FROM judged
        )
        SELECT *,
            list_where([1, 2, 3, 4], [
                passport_expired OR passport_blocked, contract_expired, city_change, amount_probing
            ]) AS types,
            len(types) > 0 AS any_hit,
            city_change OR amount_probing AS sequence_hit
        FROM checks
    )"""


def hits(source: str, blacklist: str = "dwh_blacklist") -> str:
    return f"(SELECT *, unnest(types) AS fraud_type_id FROM {with_fraud_checks(source, blacklist)})"


OPERATIONS = operations()
LINKED_OPERATIONS = linked()
CHECKED_OPERATIONS = with_fraud_checks(LINKED_OPERATIONS)
HITS = hits(LINKED_OPERATIONS)

EVENT_COLUMNS = """trans_date AS event_dt, passport_num AS passport, fio, phone,
    ['passport', 'contract', 'city', 'amount'][fraud_type_id] AS event_type"""

CONFORMED_TRANSACTIONS = rf"""(
    SELECT row_id, file_date, transaction_id AS trans_id,
        CASE WHEN regexp_full_match(time_text, '{_DATE_PATTERN} {_TIME_PATTERN}') AND time_text >= '0001'
            THEN try_cast(time_text AS TIMESTAMP) END AS trans_date,
        card_num, oper_type,
        CASE WHEN regexp_full_match(amount_text, '[+-]?\d+([,.]\d+)?')
            THEN try_cast(replace(amount_text, ',', '.') AS DECIMAL(14, 2)) END AS amt,
        oper_result, terminal,
        CASE WHEN coalesce(trim(transaction_id, ' '), '') = '' THEN 'no_id'
            WHEN time_text <> '' AND trans_date IS NULL THEN 'bad_date'
            WHEN amount_text <> '' AND amt IS NULL THEN 'bad_amount' END AS reject_reason
    FROM (
        SELECT *, trim(transaction_date, ' ') AS time_text, trim(amount, ' ') AS amount_text
        FROM txn_feed
    )
)"""

CONFORMED_BLACKLIST = f"""(
    SELECT row_id, file_date, passport AS passport_num,
        CASE WHEN regexp_full_match(day_text, '{_DATE_PATTERN}( {_TIME_PATTERN})?') AND day_text >= '0001'
            THEN try_cast(day_text[:10] AS DATE) END AS entry_dt,
        CASE WHEN coalesce(trim(passport, ' '), '') = '' THEN 'no_id'
            WHEN day_text <> '' AND entry_dt IS NULL THEN 'bad_date' END AS reject_reason
    FROM (SELECT *, trim("date", ' ') AS day_text FROM blacklist_feed)
)"""


def _select_new_rows(source: str, key: str, target: str) -> str:
    return f"""(
        SELECT * EXCLUDE (reject_reason) FROM {source} ANTI JOIN {target} USING ({key})
        WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_date, row_id) = 1
    )"""


ADDED_TRANSACTIONS = _select_new_rows(
    CONFORMED_TRANSACTIONS, "trans_id", "dwh_transactions"
)
ADDED_BLACKLIST_ENTRIES = _select_new_rows(
    CONFORMED_BLACKLIST, "passport_num", "dwh_blacklist"
)

DEDUPLICATED_SNAPSHOTS = f"""(
    SELECT terminal_id, file_date, arg_min({TERMINAL_STATE}, row_id) AS state
    FROM terminal_feed WHERE trim(terminal_id, ' ') <> '' GROUP BY terminal_id, file_date
)"""

IS_STALE = (
    "coalesce(file_date <= (SELECT max(effective_from) FROM dwh_terminals_hist), false)"
)

CURRENT_TERMINALS = f"""(
    SELECT terminal_id, {TERMINAL_STATE} AS state, deleted_flg
    FROM dwh_terminals_hist WHERE effective_to = {OPEN_END}
    QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY effective_from DESC) = 1
)"""


def loaded_transactions(load_filter: str = "true") -> str:
    return f"""(
        SELECT * FROM dwh_transactions UNION ALL BY NAME
        SELECT * EXCLUDE (row_id, file_date) FROM {ADDED_TRANSACTIONS} WHERE {load_filter}
    )"""


def loaded_blacklist(load_filter: str = "true") -> str:
    return f"""(
        SELECT passport_num FROM dwh_blacklist
        UNION ALL SELECT passport_num FROM {ADDED_BLACKLIST_ENTRIES} WHERE {load_filter}
    )"""


def terminal_versions(snapshots: str, days: str) -> str:
    """Build SCD2 versions from (terminal_id, file_date, state) rows and a list of snapshot dates."""
    return f"""(
        SELECT terminal_id, unnest(coalesce(state, state_before)),
            file_date::TIMESTAMP AS effective_from,
            coalesce(
                lead(file_date) OVER (PARTITION BY terminal_id ORDER BY file_date) - INTERVAL 1 SECOND,
                {OPEN_END}
            ) AS effective_to,
            (state IS NULL)::INT AS deleted_flg
        FROM (
            SELECT *, lag(state) OVER (PARTITION BY terminal_id ORDER BY file_date) AS state_before
            FROM (
                SELECT terminal_id, unnest({days}) AS file_date
                FROM (SELECT DISTINCT terminal_id FROM {snapshots})
            ) LEFT JOIN {snapshots} USING (terminal_id, file_date)
        )
        WHERE state IS DISTINCT FROM state_before
    )"""


def loaded_history(load_filter: str = "true") -> str:
    """Merge new snapshots into the history, treating the active terminals as the oldest snapshot."""
    return f"""(
        WITH listings AS (
            SELECT * FROM {DEDUPLICATED_SNAPSHOTS} WHERE {load_filter} AND NOT {IS_STALE} UNION ALL
            SELECT terminal_id, DATE '-infinity', state FROM {CURRENT_TERMINALS} WHERE deleted_flg <> 1
        ),
        opened AS (
            SELECT *
            FROM {terminal_versions("listings", "(SELECT list(DISTINCT file_date) FROM listings)")}
            WHERE isfinite(effective_from)
        )
        SELECT * FROM opened UNION
        SELECT h.* REPLACE (
            CASE WHEN effective_to = {OPEN_END} AND next_start IS NOT NULL
                THEN next_start - INTERVAL 1 SECOND ELSE effective_to END AS effective_to
        )
        FROM dwh_terminals_hist h
        LEFT JOIN (SELECT terminal_id, min(effective_from) AS next_start FROM opened GROUP BY 1)
            USING (terminal_id)
    )"""


def cast_effective_to_as_string(history: str) -> str:
    format_expr = "strftime(effective_to, '%Y-%m-%d %H:%M:%S')"
    return f"SELECT * REPLACE ({format_expr} AS effective_to) FROM {history}"


def latest_changes(record: str, key: str) -> str:
    return f"""(
        SELECT unnest({record}), change_id, changed_at
        FROM master_updates WHERE {record}.{key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {record}.{key} ORDER BY changed_at DESC, change_id DESC
        ) = 1
    )"""


def _build_upsert_query(table: str, record: str, key: str, compare_columns: str) -> str:
    is_unchanged = " AND ".join(
        f"c.{name} IS NOT DISTINCT FROM s.{name}" for name in compare_columns.split()
    )
    return f"""(
        WITH written AS (
            SELECT c.* EXCLUDE (change_id, changed_at),
                if(s.{key} IS NULL, changed_at::DATE, s.create_dt) AS create_dt,
                if(s.{key} IS NULL, NULL, changed_at::DATE) AS update_dt
            FROM {latest_changes(record, key)} c LEFT JOIN {table} s ON s.{key} = c.{key}
            WHERE s.{key} IS NULL OR NOT ({is_unchanged})
        )
        SELECT * FROM written UNION ALL BY NAME SELECT * FROM {table} ANTI JOIN written USING ({key})
    )"""


UPSERTED_CARDS = _build_upsert_query("stg_cards", "new_card", "card_num", "account")
UPSERTED_ACCOUNTS = _build_upsert_query(
    "stg_accounts", "new_account", "account", "valid_to client"
)
UPSERTED_CLIENTS = _build_upsert_query(
    "stg_clients",
    "new_client",
    "client_id",
    "last_name first_name patronymic date_of_birth passport_num passport_valid_to phone",
)
