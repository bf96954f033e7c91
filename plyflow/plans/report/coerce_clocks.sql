-- uses: conform_sheet_rows
SELECT row_no, wc, bc FROM conform_sheet_rows
