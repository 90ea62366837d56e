SELECT file_kind, run.model_name, run.fold::INT AS fold, fields,
       TRY_CAST(fields[-1] AS DOUBLE) AS value
FROM (
    SELECT file_kind,
           regexp_extract(file_path, '^reports/([^/]*)-fold([0-9]+)/[^/]+$',
                          ['model_name', 'fold']) AS run,
           regexp_extract_all(unnest(string_split(file_text, chr(10))), '\S+') AS fields
    FROM saved_files
    WHERE file_kind IN ('report', 'metric')
)
WHERE run.fold <> '' AND isfinite(value)
