-- uses: extract_raw_data, current_games
WITH estimates AS (
    SELECT game_id AS id, greatest(arg_min(wc + bc, (feed_id, seq)) - arg_max(wc + bc, (feed_id, seq)), 0) AS estimate
    FROM extract_raw_data
    WHERE wc + bc IS NOT NULL
    GROUP BY game_id
), games AS (
    SELECT clock, estimate, (epoch_us(last_move_at) - epoch_us(created_at)) / 1e6 AS elapsed
    FROM estimates JOIN current_games USING (id)
)
SELECT clock.initial AS clock_initial, clock.increment AS clock_increment, count(*) AS n_games,
       avg(estimate) AS avg_estimate_sec, avg(elapsed) AS avg_elapsed_sec,
       avg(abs(estimate - elapsed)) AS avg_abs_error_sec
FROM games
WHERE elapsed >= 0
GROUP BY ALL
