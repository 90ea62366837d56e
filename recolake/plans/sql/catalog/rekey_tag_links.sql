-- uses: tag_mentions, merge_catalog_tags
SELECT game_id, link_role, tag_id, bool_and(added) AS added
FROM (
    SELECT game_id, link_role, tag_id, false AS added
    FROM game_links
    WHERE link_role <> 'app' AND tag_id IS NOT NULL
    UNION ALL
    SELECT game_id, link_role, tag_id, true
    FROM tag_mentions JOIN merge_catalog_tags USING (tag_kind, source_id)
)
GROUP BY game_id, link_role, tag_id
