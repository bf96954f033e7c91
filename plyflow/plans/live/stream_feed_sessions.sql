WITH marked AS (
    SELECT feed_id, ingest_ts,
           ingest_ts > lag(ingest_ts) OVER (PARTITION BY feed_id ORDER BY ingest_ts) + INTERVAL 30 MINUTE AS opens
    FROM feed_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed_id ORDER BY ingest_ts) AS session_no FROM marked
)
SELECT feed_id, min(ingest_ts) AS session_start, max(ingest_ts) AS session_end, count(*) AS n_messages
FROM numbered
GROUP BY feed_id, session_no
