SELECT ingest_ts::DATE AS activity_date, feed_id, count(*) AS n_rows, count(last_move) AS total_moves,
       count(DISTINCT game_id) AS n_games, count(DISTINCT player) AS n_players, avg(rating) AS avg_rating
FROM move_history
GROUP BY CUBE (activity_date, feed_id)
