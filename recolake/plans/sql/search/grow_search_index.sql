-- uses: index_new_documents, merge_game_aliases, rekey_tag_links, merge_catalog_tags
WITH grown_games AS (
    SELECT game_id, game_name, aliases, deck, description, false AS added FROM games
    UNION ALL
    SELECT game_id, game_name, list(alias_name), deck, description, true
    FROM index_new_documents LEFT JOIN merge_game_aliases USING (game_id)
    GROUP BY game_id, game_name, deck, description
), grown_links AS (
    SELECT game_id, link_role, tag_id FROM game_links SEMI JOIN games USING (game_id)
    UNION ALL
    SELECT game_id, link_role, tag_id
    FROM rekey_tag_links SEMI JOIN index_new_documents USING (game_id)
), ranked AS (
    WITH games AS (FROM grown_games), game_links AS (FROM grown_links),
         catalog_tags AS (FROM merge_catalog_tags)
    SELECT * FROM ({{score_search_queries}})
)
SELECT q, place, game_id, score, added FROM ranked JOIN grown_games USING (game_id)
