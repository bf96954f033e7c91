-- uses: scan_ndjson_feed
WITH loads AS (
    SELECT capture_id, row_number() OVER (PARTITION BY game_id ORDER BY fetched_ts, capture_id) > 1 AS is_added
    FROM game_captures
), lines AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS j
    FROM scan_ndjson_feed JOIN loads USING (capture_id)
), keyed AS (
    SELECT *, coalesce(CASE WHEN json_type(j, '$.game_id') = 'VARCHAR' THEN nullif(j ->> '$.game_id', '') END,
                       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN nullif(j ->> '$.id', '') END) AS game_id
    FROM lines
)
SELECT game_id, list(payload ORDER BY is_added, ingest_ts, capture_id, seq) AS records,
       count(*) AS n_records, count(*) FILTER (is_added) AS n_added
FROM keyed
WHERE game_id IS NOT NULL
GROUP BY game_id
