-- uses: followed_messages
WITH corrected AS (
    SELECT * REPLACE (CASE WHEN kind = 'move' AND game_id <> '' THEN game_id ELSE header.id END AS game_id,
                      CASE kind WHEN 'move' THEN coalesce(shown_color, color) END AS color),
           CASE WHEN kind = 'header' AND coalesce(white_player, black_player) IS NOT NULL THEN seq END AS naming_seq
    FROM followed_messages
), kept AS (
    SELECT *, max(naming_seq) OVER game AS named_at
    FROM corrected
    WINDOW game AS (PARTITION BY feed_id, game_id ORDER BY seq)
    QUALIFY kind = 'header' OR fen IS NULL OR lag([kind, fen, lm]) OVER game IS DISTINCT FROM [kind, fen, lm]
)
SELECT k.feed_id, k.seq, ingest_ts AS "timestamp", k.game_id,
       CASE color WHEN 'white' THEN h.white_player WHEN 'black' THEN h.black_player END AS player,
       CASE color WHEN 'white' THEN h.white_rating WHEN 'black' THEN h.black_rating END AS rating,
       CASE k.kind WHEN 'move' THEN k.lm END AS last_move, color, k.wc, k.bc,
       CASE k.kind WHEN 'header' THEN k.status END AS status,
       CASE k.kind WHEN 'header' THEN k.winner END AS winner
FROM kept k LEFT JOIN decode_messages h ON h.feed_id = k.feed_id AND h.seq = k.named_at
