-- uses: refresh_game_details, merge_game_aliases, rekey_tag_links, merge_catalog_tags
-- uses: build_search_documents
WITH gained AS (
    SELECT game_id, list(alias_name) AS names FROM merge_game_aliases WHERE added GROUP BY game_id
), changed_games AS (
    SELECT game_id, game_name, list_concat(aliases, names) AS aliases,
           release_year, release_month, release_day,
           d.deck, d.description, d.site_url, d.image AS image_url
    FROM games JOIN refresh_game_details d USING (game_id) LEFT JOIN gained USING (game_id)
), changed_links AS (
    SELECT game_id, link_role, tag_id, NULL AS app_id FROM rekey_tag_links
    UNION ALL
    SELECT game_id, link_role, tag_id, app_id FROM game_links WHERE link_role = 'app'
), terms AS (
    WITH games AS (FROM changed_games), game_links AS (FROM changed_links),
         catalog_tags AS (FROM merge_catalog_tags)
    SELECT * FROM ({{build_term_index}})
), changed_documents AS (
    WITH games AS (FROM changed_games), game_links AS (FROM changed_links),
         catalog_tags AS (FROM merge_catalog_tags)
    SELECT * FROM ({{build_search_documents}})
)
SELECT *,
       game_id IN (SELECT game_id FROM (FROM changed_documents EXCEPT FROM build_search_documents))
           AS refreshed
FROM terms
