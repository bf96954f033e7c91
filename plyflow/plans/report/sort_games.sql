-- uses: game_report
SELECT row_number() OVER (ORDER BY game_id) AS "position", game_id FROM game_report
