-- The saved files that hold valid JSON, with their results.
SELECT file_id, file_kind, file_path,
       (CASE WHEN json_valid(file_text) THEN file_text END)::JSON -> '$.results' AS results
FROM saved_files
WHERE json_valid(file_text)
