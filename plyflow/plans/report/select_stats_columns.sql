SELECT game_id, moves_noted AS total_moves, end_status AS status, winner_side AS winner FROM sheet_results
