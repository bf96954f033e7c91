-- uses: logged_sides, game_stats
WITH results AS (
    SELECT game_id,
           CASE lower(regexp_replace(winner, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
               WHEN 'white' THEN 'white' WHEN 'blanc' THEN 'white'
               WHEN 'black' THEN 'black' WHEN 'noir' THEN 'black' END AS winner
    FROM game_stats
)
SELECT player, count(*) AS games,
       count(*) FILTER (color = winner) AS games_won, count(*) FILTER (color <> winner) AS games_lost
FROM logged_sides JOIN results USING (game_id)
GROUP BY player
