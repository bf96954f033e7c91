-- Every channel of every readable snapshot, in written order.
WITH listings AS (
    SELECT snapshot_id, feed_id, polled_ts,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS j
    FROM channel_snapshots
), entries AS (
    SELECT snapshot_id, feed_id, polled_ts, generate_subscripts(json_keys(j), 1) AS place,
           unnest(json_keys(j)) AS channel, unnest(json_extract(j, '$.*')) AS entry
    FROM listings
)
SELECT * EXCLUDE (entry), list_contains(json_keys(entry), 'gameId') AS has_key,
       CASE WHEN json_type(entry, '$.gameId') = 'VARCHAR' THEN nullif(entry ->> '$.gameId', '') END AS game_id
FROM entries
