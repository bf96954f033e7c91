-- uses: game_sides
SELECT player AS player_a, opponent AS player_b, count(*) AS games, count(*) FILTER (points = 1) AS a_wins,
       count(*) FILTER (points = 0) AS b_wins, count(*) FILTER (points = 0.5) AS draws,
       count(*) FILTER (points IS NULL) AS undecided, max(created_at) AS last_played
FROM game_sides
WHERE player < opponent
GROUP BY player, opponent
