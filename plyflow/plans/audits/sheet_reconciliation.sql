-- uses: noted_results
WITH logged AS (
    SELECT game_id, count(last_move) AS moves,
           CASE lower(regexp_replace(arg_max(winner, row_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
               WHEN 'white' THEN 'white' WHEN 'blanc' THEN 'white'
               WHEN 'black' THEN 'black' WHEN 'noir' THEN 'black' END AS winner
    FROM sheet_rows
    GROUP BY game_id
), noted AS (
    SELECT game_id, count(*) AS n_rows, any_value(moves_noted) AS moves,
           any_value(winner) FILTER (winner IN ('white', 'black')) AS winner
    FROM noted_results
    GROUP BY game_id
)
SELECT game_id, coalesce(l.moves, 0) AS logged_moves, l.winner AS logged_winner, coalesce(n_rows, 0) AS result_rows,
       CASE WHEN l.moves IS NULL THEN 'no_rows' WHEN n_rows IS NULL THEN 'no_result'
            WHEN n_rows > 1 THEN 'repeated_result' WHEN l.winner IS DISTINCT FROM n.winner THEN 'winner_differs'
            WHEN l.moves IS DISTINCT FROM n.moves THEN 'moves_differ' ELSE 'ok' END AS verdict
FROM logged l FULL JOIN noted n USING (game_id)
WHERE game_id IS NOT NULL
