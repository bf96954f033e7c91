WITH numbered AS (
    SELECT game_id, wc, bc,
           CASE WHEN isfinite(wc) AND isfinite(bc)
                THEN row_number() OVER (PARTITION BY game_id ORDER BY feed_id, seq) - 1 END AS timed_row
    FROM move_history
    WHERE game_id IS NOT NULL
), ends AS (
    SELECT game_id, count(*) AS n_rows, min(timed_row) AS start_row, max(timed_row) AS end_row,
           arg_min(wc, timed_row) AS start_wc, arg_min(bc, timed_row) AS start_bc,
           arg_max(wc, timed_row) AS end_wc, arg_max(bc, timed_row) AS end_bc
    FROM numbered
    GROUP BY game_id
)
SELECT *, CASE WHEN start_row IS NOT NULL THEN greatest(start_wc + start_bc - end_wc - end_bc, 0) END AS duration_sec,
       printf('%02d:%02d', round_even(duration_sec, 0)::BIGINT // 60, round_even(duration_sec, 0)::BIGINT % 60)
           AS duration
FROM ends
