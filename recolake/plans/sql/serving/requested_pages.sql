-- uses: list_requests
-- Needs a table of answers: request_id, place, game_id.
SELECT request_id, place, game_id, page_no, ceil(total_games / 10)::INT AS page_count, total_games
FROM (
    SELECT request_id, place, game_id, coalesce(page_no, 1) AS page_no,
           count(*) OVER (PARTITION BY request_id)::INT AS total_games
    FROM answers JOIN list_requests USING (request_id)
)
WHERE place BETWEEN 10 * (page_no::BIGINT - 1) + 1 AND 10 * page_no::BIGINT
