-- A name only spreads to players with a greater one, which is all that the smallest name needs.
-- uses: game_sides
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT player, opponent FROM game_sides
), reach AS (
    SELECT player, player AS origin FROM links
    UNION
    SELECT opponent, origin FROM reach JOIN links USING (player) WHERE opponent > origin
)
SELECT player, min(origin) AS pool, count(*) OVER (PARTITION BY min(origin)) AS pool_size
FROM reach
GROUP BY player
