"""DuckDB reference SQL for selected corpus queries, based on their specifications rather than their implementations."""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines WHERE words > 0
), ahead AS (
    SELECT doc_id, list(number) OVER three AS numbers, list(bare) OVER three AS texts, list(words) OVER three AS sizes
    FROM filled WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[height] AS last_line, texts[1:height] AS contents
    FROM (SELECT *, generate_subscripts(numbers, 1) AS height FROM ahead)
    WHERE height = 3 OR list_sum(sizes[1:height]) >= 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line))::INT AS number, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1)
), gaps AS (
    SELECT doc_id, {'first_line': min(number), 'last_line': max(number)} AS gap
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS island FROM removed)
    GROUP BY doc_id, island
), trimmed AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(gone) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, trimmed.text, coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(listed, []) AS removed_runs
FROM documents LEFT JOIN trimmed USING (doc_id)
LEFT JOIN (SELECT doc_id, list(gap ORDER BY gap) AS listed FROM gaps GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + bits % 32]
        FOR bits IN [('0x' || substr(digest, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5) FOR n IN range(32)]
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM payloads
"""

BASE_QUALITY_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS contents
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(contents) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, contents) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM covered GROUP BY doc_id) USING (doc_id)
"""
