-- uses: serve_recommendations
WITH answers AS (FROM serve_recommendations) SELECT * FROM ({{requested_pages}})
