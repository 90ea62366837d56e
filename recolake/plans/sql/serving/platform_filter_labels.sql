-- uses: list_requests
SELECT DISTINCT request_id, tag_id, tag_name, abbreviation
FROM (SELECT request_id, unnest(applying) AS element FROM list_requests WHERE filters_valid)
JOIN catalog_tags ON tag_name = element.wanted
WHERE element.facet = 'platform' AND tag_kind = 'platform'
