-- uses: accepted_posts
SELECT * FROM ratings ANTI JOIN accepted_posts USING (user_id, game_id)
UNION ALL
SELECT user_id, game_id, post.rating, false,
       if(old.rating IS NULL, min(requested_at) OVER (PARTITION BY user_id, game_id), created_at),
       requested_at
FROM accepted_posts post LEFT JOIN ratings old USING (user_id, game_id)
QUALIFY row_number()
    OVER (PARTITION BY user_id, game_id ORDER BY requested_at DESC, request_id DESC) = 1
