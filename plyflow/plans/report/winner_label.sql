-- uses: game_report
SELECT game_id, winner_pretty FROM game_report
