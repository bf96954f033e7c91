SELECT * FROM sheet_rows
