-- uses: game_stats, logged_sides, game_durations
SELECT game_id, game_date, w.player AS white_player, b.player AS black_player,
       w.rating AS white_rating, b.rating AS black_rating, total_moves, status, winner, duration_sec
FROM game_stats
JOIN game_durations USING (game_id)
JOIN (SELECT game_id, min(ingest_ts)::DATE AS game_date FROM move_history GROUP BY game_id) USING (game_id)
LEFT JOIN (SELECT * FROM logged_sides WHERE color = 'white') w USING (game_id)
LEFT JOIN (SELECT * FROM logged_sides WHERE color = 'black') b USING (game_id)
