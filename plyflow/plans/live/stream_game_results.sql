-- uses: decode_messages
SELECT feed_id, id AS game_id, seq, ingest_ts, status, winner,
       CASE winner WHEN 'white' THEN white_player WHEN 'black' THEN black_player END AS winner_name
FROM decode_messages JOIN feed_messages USING (feed_id, seq)
WHERE id <> '' AND status <> 'started'
QUALIFY row_number() OVER (PARTITION BY feed_id, id ORDER BY seq) = 1
