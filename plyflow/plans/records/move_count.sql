SELECT record_id, contains(moves, ' ')::INTEGER AS nb_moves, len(regexp_extract_all(moves, '[^\s\v]+')) AS move_count
FROM game_records
