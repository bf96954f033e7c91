SELECT DISTINCT game_id FROM sheet_rows
