-- uses: decode_messages
WITH flagged AS (
    SELECT feed_id, kind, strlen(payload) AS n_bytes,
           kind = 'move' AND NOT bool_or(kind = 'header') OVER feed AS is_orphan,
           payload = lag(payload) OVER feed AS is_resent,
           ingest_ts < max(ingest_ts) OVER feed AS is_late
    FROM feed_messages JOIN decode_messages USING (feed_id, seq)
    WINDOW feed AS (PARTITION BY feed_id ORDER BY seq)
)
SELECT feed_id, count(*) AS n_messages, count(*) FILTER (kind = 'malformed') AS n_malformed,
       count(*) FILTER (kind = 'header') AS n_headers, count(*) FILTER (kind = 'move') AS n_moves,
       count(*) FILTER (kind = 'other') AS n_other, count(*) FILTER (is_orphan) AS n_orphans,
       count(*) FILTER (is_resent) AS n_resent, count(*) FILTER (is_late) AS n_late,
       max(n_bytes) AS max_payload_bytes
FROM flagged
GROUP BY feed_id
