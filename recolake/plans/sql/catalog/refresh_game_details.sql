-- uses: game_records
SELECT game_id,
       coalesce(nullif(r.deck, ''), nullif(g.deck, '')) AS deck,
       coalesce(nullif(r.description, ''), nullif(g.description, '')) AS description,
       coalesce(nullif(r.site_url, ''), nullif(g.site_url, '')) AS site_url,
       nullif(string_split(coalesce(nullif(r.image_url, ''), g.image_url), '/')[-1], '') AS image,
       r.file_id IS NOT NULL AS has_details
FROM games g LEFT JOIN game_records r USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY r.file_id DESC) = 1
