"""DuckDB reference SQL for the `files` queries that do not read file contents."""

from __future__ import annotations

VALIDATE_LANDING_FILES = r"""
WITH named AS (
    SELECT folder, file_name, regexp_extract(file_name, '(.*)_', 1) AS info_type,
        split_part(file_name, '.', 2) AS data_format, regexp_extract(file_name, '\d+') AS file_date,
        if(file_date[5:] = '0000', NULL, try_strptime(file_date, '%d%m%Y')::DATE)
            AS file_date_computed
    FROM landing_files WHERE regexp_full_match(file_name, '[a-z_]+_\d{8}\.[a-z]+')
)
SELECT *,
    CASE WHEN file_date_computed IS NULL THEN 'bad_date'
        WHEN file_date_computed > DATE '2021-03-04' THEN 'future_date'
        WHEN info_type = 'terminals' AND file_date_computed <= (
            SELECT coalesce(max(effective_from), DATE '1900-01-01') FROM dwh_terminals_hist
        ) THEN 'stale' END AS error
FROM named
WHERE info_type IN ('transactions', 'passport_blacklist', 'terminals')
    AND data_format IN ('txt', 'csv', 'xlsx')
"""

_IS_WAITING = "(processing_dt IS NULL AND error IS NULL)"
_IS_LOADED = "(processing_dt IS NOT NULL AND error IS NULL)"

LOAD_QUEUE = f"""
SELECT id,
    row_number() OVER (ORDER BY file_date_computed NULLS LAST, file_name, folder, id) AS position,
    folder, file_name, info_type, data_format, file_date_computed
FROM load_log WHERE {_IS_WAITING}
"""

SWEEP_INTERRUPTED_LOADS = f"""
SELECT * REPLACE (
    if({_IS_WAITING}, TIMESTAMP '2021-03-04 06:00:00', processing_dt) AS processing_dt,
    if({_IS_WAITING}, 'interrupted', error) AS error
)
FROM load_log
"""

LATEST_RUN_ERRORS = """
SELECT id, row_number() OVER (ORDER BY file_name, folder, id) AS position, folder, file_name, error
FROM (SELECT * FROM load_log QUALIFY rank() OVER (ORDER BY create_dt DESC) = 1)
WHERE create_dt >= DATE '2021-03-01' AND error IS NOT NULL
"""

FILE_LOAD_STATUS = f"""
SELECT folder, file_name,
    last(CASE WHEN {_IS_WAITING} THEN 'waiting' WHEN {_IS_LOADED} THEN 'loaded' ELSE 'failed' END
        ORDER BY create_dt, id) AS status,
    last(error ORDER BY create_dt, id) AS last_error,
    count(*) AS attempts, count(*) FILTER {_IS_LOADED} AS times_loaded,
    min(create_dt) AS first_seen_dt, min(processing_dt) FILTER {_IS_LOADED} AS first_loaded_dt
FROM load_log GROUP BY folder, file_name
"""

ARCHIVE_MANIFEST = """
WITH moved AS (
    SELECT id, processing_dt,
        format('{}/archive/{}{}.backup', folder, if(error IS NULL, '', 'error/'), file_name)
            AS archive_path
    FROM load_log WHERE processing_dt IS NOT NULL AND error IS DISTINCT FROM 'interrupted'
)
SELECT id, archive_path,
    row_number() OVER (PARTITION BY archive_path ORDER BY processing_dt, id) AS copy_no,
    copy_no < count(*) OVER (PARTITION BY archive_path) AS overwritten,
    archive_path || if(copy_no = 1, '', '.' || copy_no) AS numbered_path
FROM moved
"""

MISSING_DELIVERIES = f"""
WITH gaps AS (
    SELECT folder, info_type, file_date_computed + 1 AS gap_start,
        lead(file_date_computed) OVER (PARTITION BY folder, info_type ORDER BY file_date_computed) - 1
            AS gap_end
    FROM load_log WHERE {_IS_LOADED}
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
    (
        SELECT count(error) FROM load_log l
        WHERE l.folder = g.folder AND l.info_type = g.info_type
            AND l.file_date_computed BETWEEN gap_start AND gap_end
    ) AS failed_attempts
FROM gaps g WHERE gap_start <= gap_end
"""
