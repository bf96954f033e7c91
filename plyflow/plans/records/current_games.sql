-- Each game's newest export, flattened.
SELECT *, players.white.user.name AS white_player, players.black.user.name AS black_player,
       regexp_extract_all(moves, '[^\s\v]+') AS move_list,
       CASE WHEN winner IN ('white', 'black') THEN winner WHEN status IN ('draw', 'stalemate') THEN 'draw' END
           AS outcome
FROM game_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
