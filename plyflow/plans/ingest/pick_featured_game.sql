-- uses: channel_entries
SELECT snapshot_id, feed_id, channel, game_id
FROM channel_entries
WHERE has_key
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY place) = 1 AND game_id IS NOT NULL
