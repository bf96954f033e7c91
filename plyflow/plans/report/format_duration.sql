-- uses: join_game_durations
SELECT game_id, printf('%02d:%02d', seconds // 60, seconds % 60) AS duration
FROM (SELECT game_id, round_even(duration_sec, 0)::BIGINT AS seconds FROM join_game_durations)
