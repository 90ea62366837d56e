-- uses: apply_rating_posts
SELECT * FROM apply_rating_posts
