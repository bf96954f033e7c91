SELECT status, count(*) AS nb_games FROM game_records GROUP BY status
