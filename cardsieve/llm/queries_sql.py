"""What some corpus queries return, stated plainly in DuckDB SQL. The tests compare the two."""

HOST_LINE_QUALITY = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc, place, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
repeats AS (
    SELECT doc, count(DISTINCT place) AS repeated
    FROM (
        SELECT doc, unnest(range(place, place + 8)) AS place FROM windows
        WHERE len(phrase) = 8 QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
    ) GROUP BY doc
),
normalised AS (
    SELECT doc, source, md5(body) AS content,
        regexp_extract_all(lower(regexp_replace(unnest(lines), '[0-9]+', '0', 'g')), '[^\x20\x09-\x0D]+') AS line
    FROM docs
),
removals AS (
    SELECT doc, count(*) AS lost_lines, sum(len(line)) AS lost_words
    FROM (
        SELECT doc, line, count(DISTINCT content) OVER (PARTITION BY source, line) AS holders FROM normalised
        QUALIFY holders > 6 OR (holders > 3 AND 2 * holders > count(DISTINCT content) OVER (PARTITION BY source))
    ) GROUP BY doc
),
judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::BIGINT AS n_removed_words,
        coalesce(n_words - lost_words < greatest(20, n_words / 4), false) AS depleted
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN removals USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM judged
"""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (
        SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
        FROM documents
    )
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}) AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
        AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc, doc_id
"""

_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: words[i:i + 9])) AS phrase
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
places AS (
    SELECT doc, place, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
hits AS (
    SELECT doc, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS place
        FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[1:len(phrase)] = phrase
    ) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
