-- uses: pick_featured_game, decode_messages
SELECT p.snapshot_id, p.feed_id, p.game_id, h.seq AS header_seq,
       (epoch_us(h.ingest_ts) - epoch_us(s.polled_ts)) // 1000 AS latency_ms
FROM pick_featured_game p
JOIN channel_snapshots s USING (snapshot_id)
LEFT JOIN (SELECT * FROM decode_messages JOIN feed_messages USING (feed_id, seq)) h
       ON h.feed_id = p.feed_id AND h.id = p.game_id
      AND h.ingest_ts BETWEEN s.polled_ts AND s.polled_ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY p.snapshot_id ORDER BY h.ingest_ts, h.seq) = 1
