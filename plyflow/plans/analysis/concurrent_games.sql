-- A peak is reached at the top of the hour or when a game starts.
-- uses: current_games
WITH games AS (
    SELECT created_at, last_move_at, date_trunc('hour', created_at) AS hour_start
    FROM current_games
    WHERE last_move_at > created_at
), instants AS (
    SELECT DISTINCT hour_start, unnest([hour_start, created_at]) AS instant FROM games
), levels AS (
    SELECT i.hour_start, instant, count(created_at) AS live
    FROM instants i LEFT JOIN games ON created_at <= instant AND instant < last_move_at
    GROUP BY ALL
)
SELECT hour_start, n_started, max(live) AS peak_live, arg_min(instant, (-live, instant)) AS peak_at
FROM levels JOIN (SELECT hour_start, count(*) AS n_started FROM games GROUP BY ALL) USING (hour_start)
GROUP BY ALL
