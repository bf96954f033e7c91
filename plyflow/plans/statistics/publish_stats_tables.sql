-- uses: game_stats
SELECT * FROM game_stats
