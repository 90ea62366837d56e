-- uses: staff_entries
SELECT file_id, entry_no,
       entry ->> '$.reviewer' AS reviewer,
       entry ->> '$.game.id' AS game_ref,
       entry ->> '$.dlc_name' AS dlc_name,
       (entry ->> '$.score')::INT AS score,
       (entry ->> '$.release.id')::BIGINT AS release_id
FROM staff_entries
WHERE reviewer <> '' AND score BETWEEN 0 AND 255
