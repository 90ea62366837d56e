SELECT DISTINCT request_id, requested_at, user_id, game_id, rating
FROM site_requests SEMI JOIN games USING (game_id)
WHERE endpoint = 'rate' AND user_id IS NOT NULL AND rating BETWEEN -128 AND 127
