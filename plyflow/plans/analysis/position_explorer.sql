-- uses: followed_messages
WITH winners AS (
    SELECT id AS game_id, arg_max(winner, (feed_id, seq)) AS winner FROM decode_messages GROUP BY id
), visits AS (
    SELECT header.id AS game_id, split_part(fen, ' ', 1) AS board,
           lead(lm) OVER (PARTITION BY feed_id, header_seq ORDER BY seq) AS reply
    FROM followed_messages
    WHERE kind = 'move' AND header.id IS NOT NULL
), replies AS (
    SELECT board, reply AS top_reply, count(DISTINCT game_id) AS reply_games
    FROM visits
    WHERE reply IS NOT NULL
    GROUP BY board, reply
    QUALIFY row_number() OVER (PARTITION BY board ORDER BY reply_games DESC, reply) = 1
)
SELECT board, count(DISTINCT game_id) AS n_games, count(DISTINCT game_id) FILTER (winner = 'white') AS white_wins,
       count(DISTINCT game_id) FILTER (winner = 'black') AS black_wins,
       top_reply, coalesce(reply_games, 0) AS top_reply_games
FROM visits JOIN winners USING (game_id) LEFT JOIN replies USING (board)
WHERE board <> ''
GROUP BY ALL
HAVING n_games >= 2
