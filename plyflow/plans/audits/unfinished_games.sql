SELECT game_id, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts, count(last_move) AS total_moves,
       count(DISTINCT feed_id) AS n_feeds, arg_max(last_move, (feed_id, seq)) AS last_move
FROM move_history
WHERE game_id IS NOT NULL
GROUP BY game_id
HAVING bool_and(coalesce(status, 'started') = 'started')
   AND max(ingest_ts) < (SELECT max(ingest_ts) FROM move_history) - INTERVAL 1 HOUR
