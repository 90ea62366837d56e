-- uses: saved_json
SELECT file_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
FROM (
    SELECT file_id, json_extract(results, '$[*]') AS entries
    FROM saved_json
    WHERE file_kind = 'staff_reviews' AND json_type(results) = 'ARRAY'
)
