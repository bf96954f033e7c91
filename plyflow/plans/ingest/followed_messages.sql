-- Headers and moves with their feed's latest header, the turn since it and the colour that follows.
-- uses: decode_messages
WITH placed AS (
    SELECT *, max(seq) FILTER (kind = 'header') OVER (PARTITION BY feed_id ORDER BY seq) AS header_seq
    FROM decode_messages JOIN feed_messages USING (feed_id, seq)
    WHERE kind IN ('header', 'move')
), turns AS (
    SELECT *, count(*) FILTER (kind = 'move') OVER (PARTITION BY feed_id, header_seq ORDER BY seq) AS turn
    FROM placed
)
SELECT t.*, h AS header,
       CASE WHEN t.kind = 'header' THEN NULL
            WHEN (turn + (header_seq IS NULL)::INTEGER) % 2 = 1 THEN 'white' ELSE 'black' END AS color,
       CASE split_part(t.fen, ' ', 2) WHEN 'b' THEN 'white' WHEN 'w' THEN 'black' END AS shown_color
FROM turns t LEFT JOIN decode_messages h ON h.feed_id = t.feed_id AND h.seq = t.header_seq
