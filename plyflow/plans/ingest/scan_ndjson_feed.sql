WITH files AS (
    SELECT capture_id, fetched_ts, string_split_regex(body, '\r?\n') AS lines FROM game_captures
), numbered AS (
    SELECT capture_id, generate_subscripts(lines, 1) - 1 AS seq, fetched_ts AS ingest_ts, unnest(lines) AS payload
    FROM files
)
SELECT * FROM numbered WHERE regexp_matches(payload, '[^ \t]')
