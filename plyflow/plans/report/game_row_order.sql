SELECT row_no, game_id, row_number() OVER (PARTITION BY game_id ORDER BY row_no) - 1 AS row_order
FROM sheet_rows
WHERE game_id IS NOT NULL
