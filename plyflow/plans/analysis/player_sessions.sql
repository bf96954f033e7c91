-- uses: game_sides
WITH played AS (
    SELECT player, id, created_at, last_move_at, nullif(opponent, player) AS opponent, bool_or(points = 1) AS won
    FROM game_sides
    WHERE last_move_at >= created_at
    GROUP BY ALL
), marked AS (
    SELECT *, created_at > INTERVAL 30 MINUTE + max(last_move_at) OVER (
               PARTITION BY player ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM played
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player ORDER BY created_at, id) AS session_no FROM marked
)
SELECT player, min(created_at) AS session_start, max(last_move_at) AS session_end, count(*) AS games,
       count(*) FILTER (won) AS games_won, count(DISTINCT opponent) AS n_opponents
FROM numbered
GROUP BY player, session_no
