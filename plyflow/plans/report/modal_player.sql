-- uses: conform_sheet_rows
SELECT game_id, side AS color, player
FROM conform_sheet_rows
WHERE names_player
GROUP BY game_id, side, player
QUALIFY row_number() OVER (PARTITION BY game_id, side ORDER BY count(*) DESC, player) = 1
