-- uses: current_games
SELECT speed, floor(gap / 100)::BIGINT * 100 AS gap_from, count(*) AS n_games,
       count(*) FILTER (outcome = 'white') AS white_wins, count(*) FILTER (outcome = 'black') AS black_wins,
       count(*) FILTER (outcome = 'draw') AS draws, (white_wins + draws / 2) / n_games AS white_score,
       avg(1 / (1 + pow(10, -gap / 400))) AS expected_score
FROM (SELECT speed, outcome, players.white.rating::BIGINT - players.black.rating AS gap FROM current_games)
WHERE outcome IS NOT NULL AND gap IS NOT NULL
GROUP BY speed, gap_from
