-- uses: followed_messages, current_games
WITH runs AS (
    SELECT header.id AS game_id, coalesce(list(lm ORDER BY seq) FILTER (kind = 'move'), []) AS run
    FROM followed_messages
    WHERE header.id IS NOT NULL
    GROUP BY header.id, feed_id, header_seq
), compared AS (
    SELECT game_id, run, move_list, max(len(run)) OVER (PARTITION BY game_id) AS seen_moves,
           len(move_list) AS record_moves
    FROM runs LEFT JOIN current_games ON id = game_id
)
SELECT game_id, seen_moves, record_moves,
       CASE WHEN record_moves IS NULL THEN 'no_record'
            WHEN bool_or(run = move_list) THEN 'complete'
            WHEN seen_moves = 0 THEN 'nothing_seen'
            WHEN bool_or(len(run) = seen_moves AND run = move_list[:seen_moves]) THEN 'cut'
            ELSE 'differs' END AS verdict
FROM compared
GROUP BY game_id, seen_moves, record_moves
