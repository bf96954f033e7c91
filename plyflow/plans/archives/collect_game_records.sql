-- uses: key_archive_records
SELECT game_id, list(payload ORDER BY feed_id, seq) AS records, count(*) AS n_records
FROM key_archive_records
GROUP BY game_id
