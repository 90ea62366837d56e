-- uses: library_entries
SELECT user_id, app_id, playtime
FROM library_entries
QUALIFY row_number()
    OVER (PARTITION BY user_id, app_id ORDER BY requested_at DESC, request_id DESC) = 1
