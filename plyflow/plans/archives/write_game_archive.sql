-- uses: key_archive_records
SELECT if(row_number() OVER game = 1, '[', ',') || regexp_replace(payload, '[\r\n]', ' ', 'g')
       || if(lead(seq) OVER game IS NULL, ']', '') AS line_text
FROM key_archive_records
WINDOW game AS (PARTITION BY game_id ORDER BY feed_id, seq)
