-- uses: generate_recommendations
SELECT user_id, list_rank, coalesce(fresh.game_id, old.game_id) AS game_id,
       CASE WHEN fresh.game_id = old.game_id THEN 'same'
            WHEN fresh.game_id <> old.game_id THEN 'replaced'
            WHEN old.game_id IS NULL THEN 'inserted'
            ELSE 'kept' END AS outcome
FROM generate_recommendations fresh FULL JOIN stored_recs old USING (user_id, list_rank)
