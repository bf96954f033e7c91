WITH clocks AS (
    SELECT * REPLACE (CASE WHEN isfinite(wc) THEN wc END AS wc, CASE WHEN isfinite(bc) THEN bc END AS bc)
    FROM move_history
), answers AS (
    SELECT feed_id, seq, game_id, player, color, CASE color WHEN 'white' THEN wc ELSE bc END AS clock_left,
           CASE color WHEN 'white' THEN lag(wc) OVER feed - wc ELSE lag(bc) OVER feed - bc END AS clock_used
    FROM clocks
    WINDOW feed AS (PARTITION BY feed_id ORDER BY seq)
    QUALIFY lag(game_id) OVER feed = game_id
        AND lag(color) OVER feed = CASE color WHEN 'white' THEN 'black' WHEN 'black' THEN 'white' END
)
SELECT *, avg(clock_used) OVER (PARTITION BY feed_id, game_id, color ORDER BY seq ROWS 4 PRECEDING) AS recent_avg_used
FROM answers
