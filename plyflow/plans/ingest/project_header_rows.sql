-- uses: extract_raw_data
SELECT * FROM extract_raw_data WHERE color IS NULL
