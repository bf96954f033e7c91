-- uses: current_games
SELECT id, record_id, status, winner, last_move_at, white_player, black_player, len(move_list) AS move_count
FROM current_games
