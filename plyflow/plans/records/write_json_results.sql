-- uses: games_by_status
SELECT * FROM games_by_status
