-- uses: append_history
WITH timed AS (
    SELECT *, CASE WHEN NOT is_new THEN 0 WHEN timestamp < '2025-03-10' THEN 1 WHEN timestamp < '2025-03-16' THEN 2
                   ELSE 3 END AS added_in
    FROM append_history
)
SELECT refresh_no, count(seq) AS raw_rows, count(DISTINCT player) AS n_players, count(DISTINCT game_id) AS n_games,
       count(DISTINCT (player, game_id)) FILTER (player IS NOT NULL AND game_id IS NOT NULL) AS player_games,
       count(last_move) FILTER (player IS NOT NULL) AS player_moves,
       count(last_move) FILTER (game_id IS NOT NULL) AS game_moves,
       count(DISTINCT game_id) FILTER (winner IS NOT NULL) AS n_decided
FROM (VALUES (0), (1), (2), (3)) refreshes (refresh_no) LEFT JOIN timed ON added_in <= refresh_no
GROUP BY refresh_no
