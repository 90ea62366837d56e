-- uses: active_accounts, last_used_id
SELECT account_id,
       (SELECT id FROM last_used_id) + row_number() OVER (ORDER BY account_id) AS user_id,
       played_games
FROM active_accounts
