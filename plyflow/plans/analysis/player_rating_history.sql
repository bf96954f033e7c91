WITH marked AS (
    SELECT *, rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY player ORDER BY ingest_ts, feed_id, seq) AS opens
    FROM move_history
    WHERE player IS NOT NULL AND rating IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY player ORDER BY ingest_ts, feed_id, seq)::BIGINT AS version
    FROM marked
)
SELECT player, version, rating, min(ingest_ts) AS valid_from, lead(min(ingest_ts)) OVER runs AS valid_to,
       rating::BIGINT - lag(rating) OVER runs AS rating_change, count(*) AS n_rows
FROM numbered
GROUP BY player, version, rating
WINDOW runs AS (PARTITION BY player ORDER BY version)
