-- uses: followed_messages
SELECT feed_id, count(header_seq) OVER (PARTITION BY feed_id ORDER BY header_seq NULLS FIRST) AS segment_no,
       any_value(header.id) AS game_id, any_value(header.status) AS status,
       count(color) AS n_moves, min(seq) AS first_seq, max(seq) AS last_seq
FROM followed_messages
GROUP BY feed_id, header_seq
