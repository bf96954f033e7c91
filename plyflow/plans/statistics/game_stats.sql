-- arg_max skips null values, so each column is its own last non-null one.
SELECT game_id, count(last_move) AS total_moves,
       arg_max(status, (feed_id, seq)) AS status, arg_max(winner, (feed_id, seq)) AS winner
FROM move_history
WHERE game_id IS NOT NULL
GROUP BY game_id
