SELECT request_id, requested_at, user_id,
       (element ->> '$.appid')::BIGINT AS app_id,
       (element ->> '$.playtime_forever')::BIGINT AS playtime
FROM (
    SELECT *,
           unnest(json_extract(CASE WHEN json_valid(library_json) THEN library_json END,
                               '$.response.games[*]')) AS element
    FROM site_requests
    WHERE endpoint = 'library'
)
