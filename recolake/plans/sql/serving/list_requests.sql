SELECT DISTINCT request_id, endpoint, user_id, q, page_no,
       TRY_CAST(split_part(year_range, ';', 1) AS INT) AS year_from,
       TRY_CAST(split_part(year_range, ';', 2) AS INT) AS year_to,
       coalesce(year_range, '') = ''
           OR (regexp_full_match(year_range, '\d{1,4};\d{1,4}') AND year_from <= year_to)
           AS filters_valid,
       coalesce([element FOR element IN facets IF element.wanted <> '' AND element.facet IN (
           'genre', 'theme', 'franchise', 'platform', 'developer', 'publisher', 'age_rating'
       )], []) AS applying
FROM site_requests
WHERE endpoint IN ('search', 'recommendations', 'history')
