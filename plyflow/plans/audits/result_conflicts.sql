WITH games AS (
    SELECT game_id, count(DISTINCT (status, winner)) FILTER (status <> 'started') AS n_outcomes,
           arg_max(status, (feed_id, seq)) = 'started' AS reopened,
           last(status ORDER BY feed_id, seq) FILTER (status <> 'started') AS final_status,
           last(winner ORDER BY feed_id, seq) FILTER (status <> 'started') AS final_winner,
           arg_max(status, (feed_id, seq)) AS published_status, arg_max(winner, (feed_id, seq)) AS published_winner
    FROM move_history
    WHERE game_id IS NOT NULL
    GROUP BY game_id
)
SELECT * FROM games WHERE n_outcomes > 1 OR (n_outcomes = 1 AND reopened)
