SELECT player, count(DISTINCT game_id) AS num_games, count(last_move) AS total_moves,
       avg(wc) FILTER (NOT isnan(wc)) AS avg_wc, avg(bc) FILTER (NOT isnan(bc)) AS avg_bc, 0::BIGINT AS wins
FROM move_history
WHERE player IS NOT NULL
GROUP BY player
