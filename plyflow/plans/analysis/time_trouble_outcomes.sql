-- uses: game_stats
WITH sides AS (
    SELECT game_id, unnest(['white', 'black']) AS color,
           unnest([min(wc) FILTER (isfinite(wc)), min(bc) FILTER (isfinite(bc))]) AS lowest
    FROM move_history
    GROUP BY game_id
)
SELECT color,
       CASE WHEN lowest < 5 THEN 'under_5' WHEN lowest < 15 THEN 'under_15' WHEN lowest < 60 THEN 'under_60'
            ELSE 'comfortable' END AS band,
       count(*) AS n_sides, count(*) FILTER (color <> winner) AS n_lost,
       count(*) FILTER (color <> winner AND status = 'outoftime') AS n_lost_on_time, n_lost / n_sides AS loss_rate
FROM sides JOIN game_stats USING (game_id)
WHERE winner IN ('white', 'black') AND lowest IS NOT NULL
GROUP BY color, band
