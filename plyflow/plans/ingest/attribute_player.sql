-- uses: extract_raw_data
SELECT feed_id, seq, player, rating FROM extract_raw_data WHERE color IS NOT NULL
