-- uses: pick_featured_game, scan_ndjson_feed
WITH served AS (
    SELECT p.feed_id, p.snapshot_id, p.game_id, s.polled_ts, c.capture_id
    FROM pick_featured_game p
    JOIN channel_snapshots s USING (snapshot_id)
    JOIN game_captures c ON c.game_id = p.game_id AND c.fetched_ts >= s.polled_ts
    QUALIFY row_number() OVER (PARTITION BY p.snapshot_id ORDER BY c.fetched_ts, c.capture_id) = 1
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY polled_ts, snapshot_id, l.seq) - 1 AS seq,
       snapshot_id, game_id, payload
FROM served JOIN scan_ndjson_feed l USING (capture_id)
WHERE json_valid(payload)
