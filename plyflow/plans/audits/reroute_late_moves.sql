-- uses: followed_messages
SELECT m.feed_id, m.seq, m.header.id AS counted_game_id, m.game_id, m.lm AS last_move, m.shown_color AS color,
       h.seq AS header_seq,
       CASE m.shown_color WHEN 'white' THEN h.white_player WHEN 'black' THEN h.black_player END AS player
FROM followed_messages m
LEFT JOIN decode_messages h ON h.feed_id = m.feed_id AND h.id = m.game_id AND h.seq < m.seq
WHERE m.kind = 'move' AND m.game_id <> '' AND m.game_id IS DISTINCT FROM m.header.id
QUALIFY row_number() OVER (PARTITION BY m.feed_id, m.seq ORDER BY h.seq DESC) = 1
