SELECT game_id AS id, arg_max(status, (feed_id, seq)) AS status, arg_max(winner, (feed_id, seq)) AS winner,
       string_agg(last_move, ' ' ORDER BY feed_id, seq) AS moves
FROM move_history
WHERE game_id IS NOT NULL
GROUP BY game_id
