-- uses: saved_json
SELECT file_id, results AS record,
       (results ->> '$.id')::BIGINT AS game_id,
       results ->> '$.name' AS game_name,
       results ->> '$.site_detail_url' AS site_url,
       results ->> '$.deck' AS deck,
       results ->> '$.description' AS description,
       results ->> '$.image.small_url' AS image_url,
       coalesce(results ->> '$.original_release_date', '') = '' AS estimated_date,
       (CASE WHEN estimated_date
             THEN [results ->> '$.expected_release_year',
                   results ->> '$.expected_release_month',
                   results ->> '$.expected_release_day']
             ELSE string_split(split_part(results ->> '$.original_release_date', ' ', 1), '-')
        END)::INT[] AS parts,
       parts[1] AS release_year, parts[2] AS release_month, parts[3] AS release_day
FROM saved_json
WHERE file_kind = 'game' AND game_id IS NOT NULL AND game_name IS NOT NULL
