-- uses: decode_messages
WITH sightings AS (
    SELECT ingest_ts, feed_id, seq, unnest([white_player, black_player]) AS player,
           unnest([white_rating, black_rating]) AS rating
    FROM decode_messages JOIN feed_messages USING (feed_id, seq)
    WHERE kind = 'header'
)
SELECT player, count(*) AS n_sightings, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
       max(rating) AS peak_rating, arg_max(rating, (ingest_ts, feed_id, seq, rating)) AS latest_rating
FROM sightings
WHERE player IS NOT NULL
GROUP BY player
