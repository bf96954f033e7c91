-- uses: followed_messages
SELECT header.id AS game_id, list(payload ORDER BY feed_id, seq) AS records, count(*) AS n_records,
       count(*) FILTER (kind = 'move') AS n_moves, count(DISTINCT feed_id) AS n_feeds
FROM followed_messages
WHERE header.id <> ''
GROUP BY header.id
