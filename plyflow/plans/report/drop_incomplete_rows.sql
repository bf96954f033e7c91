SELECT * FROM sheet_rows WHERE game_id IS NOT NULL AND player IS NOT NULL AND color IS NOT NULL
