-- uses: distinct_games, game_duration
SELECT game_id, duration_sec FROM distinct_games LEFT JOIN game_duration USING (game_id) WHERE game_id IS NOT NULL
