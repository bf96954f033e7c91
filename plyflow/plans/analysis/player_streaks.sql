-- uses: game_sides
WITH numbered AS (
    SELECT player, points, row_number() OVER (PARTITION BY player ORDER BY created_at, id) AS game_no,
           row_number() OVER (PARTITION BY player, points ORDER BY created_at, id) AS alike_no
    FROM game_sides
    WHERE player <> opponent AND points IS NOT NULL AND created_at IS NOT NULL
), streaks AS (
    SELECT player, points, count(*) AS n_games, max(game_no) AS last_game
    FROM numbered
    GROUP BY player, points, game_no - alike_no
)
SELECT player, max(last_game) AS games,
       coalesce(max(n_games) FILTER (points = 1), 0) AS longest_win_streak,
       coalesce(max(n_games) FILTER (points = 0), 0) AS longest_loss_streak,
       CASE arg_max(points, last_game) WHEN 1 THEN 'win' WHEN 0 THEN 'loss' ELSE 'draw' END AS current_outcome,
       arg_max(n_games, last_game) AS current_streak
FROM streaks
GROUP BY player
