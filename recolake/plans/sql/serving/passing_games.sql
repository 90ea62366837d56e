-- uses: list_requests, release_dates, named_links
-- By brute force: every request is held against every game.
SELECT request_id, game_id
FROM release_dates
LEFT JOIN (
    SELECT game_id, list({'facet': link_role, 'wanted': tag_name}) AS tagged
    FROM named_links
    GROUP BY game_id
) USING (game_id)
JOIN list_requests ON NOT filters_valid OR (
    (year_from IS NULL OR year(release_date) BETWEEN year_from AND year_to)
    AND (len(applying) = 0 OR list_has_all(tagged, applying))
)
