-- uses: pivot_players, noted_results, format_duration
SELECT game_id, white_player, black_player, moves_noted AS total_moves, end_status AS status,
       CASE winner WHEN 'white' THEN '⚪ ' || coalesce(white_player, '—')
                   WHEN 'black' THEN '⚫ ' || coalesce(black_player, '—')
                   WHEN 'draw' THEN '½–½' ELSE '—' END AS winner_pretty,
       duration
FROM pivot_players LEFT JOIN noted_results USING (game_id) LEFT JOIN format_duration USING (game_id)
