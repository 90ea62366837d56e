-- uses: replay_site_writes
SELECT * FROM replay_site_writes
