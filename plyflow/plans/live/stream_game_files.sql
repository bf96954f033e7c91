-- uses: read_topic
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS j FROM read_topic
), keyed AS (
    SELECT *, coalesce(CASE WHEN json_type(j, '$.game_id') = 'VARCHAR' THEN nullif(j ->> '$.game_id', '') END,
                       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN nullif(j ->> '$.id', '') END) AS game_id
    FROM parsed
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY partition_no, seq) AS position,
       trim(payload, E' \t\r\n') AS record, count(*) OVER (PARTITION BY game_id) AS n_records
FROM keyed
WHERE game_id IS NOT NULL
