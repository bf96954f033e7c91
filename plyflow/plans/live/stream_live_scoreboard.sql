-- uses: followed_messages
WITH games AS (
    SELECT feed_id, header.id AS game_id, arg_max(status, seq) FILTER (kind = 'header') AS status,
           arg_max(winner, seq) FILTER (kind = 'header') AS winner, count(color) AS n_moves,
           max(seq) FILTER (kind = 'move') AS move_seq, max(seq) AS last_seq
    FROM followed_messages
    WHERE header.id IS NOT NULL
    GROUP BY feed_id, header.id
)
SELECT g.feed_id, g.game_id, g.status, g.winner, n_moves, fen, lm AS last_move, wc, bc, last_seq
FROM games g LEFT JOIN decode_messages m ON m.feed_id = g.feed_id AND m.seq = g.move_seq
