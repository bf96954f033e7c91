-- uses: game_facts
SELECT status, count(*) AS nb_games, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (winner = 'white') AS white_wins, count(*) FILTER (winner = 'black') AS black_wins,
       avg(total_moves) AS avg_move_count, median(duration_sec) AS median_duration_sec
FROM game_facts
GROUP BY status
