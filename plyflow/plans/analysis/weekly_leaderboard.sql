-- uses: game_sides
WITH scores AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, speed, player,
           count(*) AS games, count(*) FILTER (outcome = color) AS games_won, sum(points) AS points
    FROM game_sides
    WHERE outcome IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, speed,
       (row_number() OVER (PARTITION BY week_start, speed ORDER BY points DESC, games, player))::INTEGER AS place,
       player, games, games_won, points
FROM scores
QUALIFY place <= 10
