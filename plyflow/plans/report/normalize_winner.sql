-- uses: noted_results
SELECT game_id, winner_side, winner FROM noted_results
