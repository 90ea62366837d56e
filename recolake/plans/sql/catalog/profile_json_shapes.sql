WITH RECURSIVE documents AS (
    SELECT file_id, file_kind, (CASE WHEN json_valid(file_text) THEN file_text END)::JSON AS root
    FROM saved_files
    WHERE file_kind IN ('game', 'tag', 'staff_reviews')
), nodes AS (
    SELECT file_id, NULL::VARCHAR AS key_path, root AS node FROM documents
    UNION ALL
    SELECT file_id,
           CASE WHEN json_type(node) = 'ARRAY' THEN key_path
                ELSE concat_ws('.', key_path, child.key || if(child.type = 'ARRAY', '[]', '')) END,
           child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT file_kind, shape, count(*) AS file_count
FROM (
    SELECT file_kind,
           CASE WHEN bool_and(root IS NULL) THEN '(invalid)'
                ELSE coalesce(string_agg(DISTINCT key_path, ',' ORDER BY key_path), '') END AS shape
    FROM documents JOIN nodes USING (file_id)
    GROUP BY file_id, file_kind
)
GROUP BY file_kind, shape
