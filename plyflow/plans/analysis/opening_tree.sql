-- uses: current_games
WITH played AS (
    SELECT outcome, move_list[:unnest(generate_series(1, least(len(move_list), 10)))] AS moves
    FROM current_games
    WHERE len(move_list) > 0
), lines AS (
    SELECT moves, count(*) AS n_games, count(*) FILTER (outcome = 'white') AS white_wins,
           count(*) FILTER (outcome = 'black') AS black_wins, count(*) FILTER (outcome = 'draw') AS draws
    FROM played
    GROUP BY moves
)
SELECT array_to_string(l.moves, ' ') AS line, len(l.moves)::INTEGER AS depth,
       l.n_games, l.white_wins, l.black_wins, l.draws,
       l.n_games / coalesce(parent.n_games, (SELECT count(*) FROM played WHERE len(moves) = 1)) AS share_of_parent
FROM lines l LEFT JOIN lines parent ON parent.moves = array_pop_back(l.moves)
