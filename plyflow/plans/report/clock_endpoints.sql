-- uses: conform_sheet_rows
SELECT game_id, arg_min(wc, row_no) AS start_wc, arg_min(bc, row_no) AS start_bc,
       arg_max(wc, row_no) AS end_wc, arg_max(bc, row_no) AS end_bc
FROM conform_sheet_rows
WHERE times_game
GROUP BY game_id
