-- uses: decode_messages
WITH windowed AS (
    SELECT feed_id, kind, payload,
           time_bucket(INTERVAL 5 MINUTE, ingest_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM decode_messages JOIN feed_messages USING (feed_id, seq)
)
SELECT feed_id, window_start, count(*) AS n_messages, count(*) FILTER (kind = 'malformed') AS n_malformed,
       count(*) FILTER (kind = 'header') AS n_headers, count(*) FILTER (kind = 'move') AS n_moves,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM windowed
GROUP BY feed_id, window_start
