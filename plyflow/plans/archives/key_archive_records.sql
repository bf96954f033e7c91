-- uses: decode_messages
SELECT feed_id, seq, coalesce(nullif(d.game_id, ''), nullif(id, '')) AS game_id, payload
FROM decode_messages d JOIN feed_messages USING (feed_id, seq)
WHERE d.game_id <> '' OR id <> ''
