-- uses: game_sides
WITH active AS (
    SELECT DISTINCT player, date_trunc('week', created_at)::DATE AS week FROM game_sides WHERE created_at IS NOT NULL
), placed AS (
    SELECT week, min(week) OVER history AS cohort_week, week - lag(week) OVER history > 7 AS has_returned
    FROM active
    WINDOW history AS (PARTITION BY player ORDER BY week)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       max(count(*)) OVER (PARTITION BY cohort_week) AS cohort_size, count(*) AS n_active,
       count(*) FILTER (has_returned) AS n_returned, count(*) / max(count(*)) OVER (PARTITION BY cohort_week) AS retention
FROM placed
GROUP BY cohort_week, week
