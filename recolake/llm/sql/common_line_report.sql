-- What each document loses of the lines of at least 40 characters that five documents share.
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM numbered
),
keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
judged AS (
    SELECT *,
        length(line_key) >= 40
        AND count(DISTINCT [doc_id]) OVER holders >= 5
        AND doc_id IS DISTINCT FROM max(doc_id) OVER holders AS dropped
    FROM keyed
    WINDOW holders AS (PARTITION BY line_key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
