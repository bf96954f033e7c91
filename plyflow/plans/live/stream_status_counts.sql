-- uses: current_games
SELECT status, count(*) AS nb_games, avg(len(move_list)) AS avg_move_count FROM current_games GROUP BY status
