WITH records AS (
    SELECT file_id,
           unnest(regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM saved_files
    WHERE file_kind = 'user_reviews'
), split AS (
    SELECT file_id,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM records
)
SELECT file_id,
       TRY_CAST(fields[1] AS INT) AS score,
       try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS reviewed_at,
       fields[3] AS game_name, fields[4] AS game_ref, fields[5] AS reviewer
FROM split
WHERE len(fields) = 5
  AND regexp_full_match(fields[1], '[0-9]+') AND score <= 255
  AND strftime(reviewed_at, '%Y-%m-%d %H:%M:%S') = fields[2]
  AND game_ref <> '' AND reviewer <> ''
