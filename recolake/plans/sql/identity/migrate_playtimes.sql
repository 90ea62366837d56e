-- uses: load_playtimes, admit_accounts
SELECT user_id, app_id, playtime FROM load_playtimes JOIN admit_accounts USING (account_id)
