-- uses: serve_rating_history
WITH answers AS (FROM serve_rating_history) SELECT * FROM ({{requested_pages}})
