-- uses: followed_messages
SELECT feed_id, seq, ingest_ts AS "timestamp", header.id AS game_id,
       CASE color WHEN 'white' THEN header.white_player WHEN 'black' THEN header.black_player END AS player,
       CASE color WHEN 'white' THEN header.white_rating WHEN 'black' THEN header.black_rating END AS rating,
       CASE kind WHEN 'move' THEN lm END AS last_move, color, wc, bc,
       CASE kind WHEN 'header' THEN status END AS status,
       CASE kind WHEN 'header' THEN winner END AS winner
FROM followed_messages
