"""DuckDB reference SQL for the `insights` queries, excluding samples and estimates."""

from __future__ import annotations

from cardsieve.queries import common_sql as sql

FRAUD_DAILY_SUMMARY = f"""
SELECT trans_date::DATE AS trans_day, fraud_type_id, count(*) AS operations,
    count(*) FILTER (fraud_type_id IN types) AS hits,
    count(DISTINCT account) FILTER (fraud_type_id IN types) AS accounts,
    {sql.sum_amount(f"fraud_type_id IN types AND {sql.IS_PAYOUT}")} AS paid_amt,
    hits / operations AS hit_rate
FROM (SELECT *, unnest([1, 2, 3, 4]) AS fraud_type_id FROM {sql.CHECKED_OPERATIONS})
GROUP BY trans_day, fraud_type_id
"""

CLIENT_FRAUD_PROFILE = f"""
SELECT client_id, phone,
    count(*) FILTER (1 IN types) AS passport_hits, count(*) FILTER (2 IN types) AS contract_hits,
    count(*) FILTER (3 IN types) AS city_hits, count(*) FILTER (4 IN types) AS amount_hits,
    count(*) AS flagged, count(DISTINCT card_num) AS cards, {sql.sum_amount()} AS paid_amt,
    min(trans_date) AS first_event_dt, max(trans_date) AS last_event_dt
FROM {sql.CHECKED_OPERATIONS} WHERE any_hit AND client_id IS NOT NULL GROUP BY client_id, phone
"""

RISKIEST_TERMINALS = f"""
WITH terminals AS (
    SELECT city, terminal, count(*) AS operations, count(*) FILTER (sequence_hit) AS flagged,
        flagged / operations AS flagged_share
    FROM {sql.CHECKED_OPERATIONS} WHERE city IS NOT NULL GROUP BY city, terminal
)
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY flagged_share DESC, operations DESC, terminal))::INT
        AS position,
    * EXCLUDE (city)
FROM terminals WHERE operations >= 20 AND flagged > 0 QUALIFY position <= 10
"""

FRAUD_RATE_ROLLUP = f"""
SELECT (3 - bit_count(grouping(city, terminal_type, oper_type)))::INT AS level,
    city, terminal_type, oper_type, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejected, count(*) FILTER (any_hit) AS flagged,
    count(DISTINCT account) FILTER (any_hit) AS flagged_accounts, flagged / operations AS flagged_share
FROM {sql.CHECKED_OPERATIONS} GROUP BY ROLLUP (city, terminal_type, oper_type) HAVING operations > 0
"""

RULE_OVERLAP = f"""
SELECT passport_expired, passport_blocked, contract_expired, city_change, amount_probing,
    count(*) AS operations, count(DISTINCT account) AS accounts
FROM {sql.CHECKED_OPERATIONS} GROUP BY ALL
"""

FRAUD_INCIDENTS = f"""
WITH openings AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY account ORDER BY trans_date)
        + INTERVAL 60 MINUTE AS opens
    FROM {sql.CHECKED_OPERATIONS} WHERE any_hit
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY trans_date) AS incident
    FROM openings
)
SELECT account, min(trans_date) AS start_dt, max(trans_date) AS end_dt, count(*) AS flagged,
    array_to_string(list_sort(list_distinct(flatten(list(types)))), ',') AS fraud_types,
    {sql.sum_amount()} AS paid_amt
FROM numbered GROUP BY account, incident
"""

_OPERATIONS_WITH_FIRST_HIT = f"""(
    SELECT *, min(trans_date) FILTER (sequence_hit) OVER (PARTITION BY account) AS first_hit_dt
    FROM {sql.CHECKED_OPERATIONS} WHERE account IS NOT NULL
)"""

SPEND_AFTER_FIRST_HIT = f"""
SELECT account, first_hit_dt,
    count(*) FILTER (days_after = 0) AS same_day_payouts, {sql.sum_amount("days_after = 0")} AS same_day_amt,
    count(*) FILTER (days_after > 0) AS later_payouts, {sql.sum_amount("days_after > 0")} AS later_amt
FROM (
    SELECT *, CASE WHEN {sql.IS_PAYOUT} AND trans_date > first_hit_dt
        THEN trans_date::DATE - first_hit_dt::DATE END AS days_after
    FROM {_OPERATIONS_WITH_FIRST_HIT} WHERE first_hit_dt IS NOT NULL
)
GROUP BY account, first_hit_dt
"""

COMMON_COMPROMISE_POINTS = f"""
SELECT terminal,
    count(DISTINCT account)
        FILTER (trans_date < first_hit_dt AND trans_date >= first_hit_dt - INTERVAL 168 HOUR) AS victims,
    count(DISTINCT account) AS accounts, victims / accounts AS victim_share
FROM {_OPERATIONS_WITH_FIRST_HIT} WHERE terminal IS NOT NULL GROUP BY terminal HAVING victims >= 2
"""

CITY_PAIR_FLOWS = f"""
SELECT previous.city AS from_city, city AS to_city, count(*) AS moves,
    count(DISTINCT account) AS accounts, count(*) FILTER (gap <= 3600 * 1000000::BIGINT) AS hits,
    quantile_disc(gap // 1000000, 0.5) AS median_gap_seconds
FROM (
    SELECT *, epoch_us(trans_date) - epoch_us(previous.trans_date) AS gap FROM {sql.moves(sql.LINKED_OPERATIONS)}
)
GROUP BY from_city, to_city
"""

ACCOUNT_VELOCITY = f"""
SELECT trans_id, account, trans_date, count(*) OVER past_hour AS operations_1h,
    coalesce(sum(amt) FILTER {sql.IS_PAYOUT} OVER past_hour, 0)::DECIMAL(24, 2) AS paid_amt_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER past_minutes AS rejects_20m
FROM {sql.LINKED_OPERATIONS} WHERE account IS NOT NULL
WINDOW past_hour AS (PARTITION BY account ORDER BY trans_date RANGE INTERVAL 60 MINUTE PRECEDING),
    past_minutes AS (PARTITION BY account ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING)
"""

EXPIRY_WATCHLIST = f"""
SELECT account, reason, last_valid_day, (last_valid_day - today)::INT AS days_left, client_id, phone,
    count(*) AS operations, max(trans_date) AS last_trans_date
FROM (
    SELECT *, (SELECT max(trans_date)::DATE FROM dwh_transactions) AS today,
        unnest(['contract', 'passport']) AS reason,
        unnest([valid_to, passport_valid_to]) AS last_valid_day
    FROM {sql.LINKED_OPERATIONS}
)
WHERE days_left BETWEEN 0 AND 30 GROUP BY ALL
"""
