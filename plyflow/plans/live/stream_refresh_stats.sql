-- uses: append_history
SELECT game_id, count(last_move) AS total_moves,
       arg_max(status, (feed_id, seq)) AS status, arg_max(winner, (feed_id, seq)) AS winner
FROM append_history
WHERE game_id IS NOT NULL
GROUP BY game_id
