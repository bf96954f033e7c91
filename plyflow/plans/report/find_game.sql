-- uses: game_card
WITH asked AS (
    SELECT search_id,
           lower(regexp_replace(nullif(term, ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS term
    FROM search_terms
)
SELECT search_id,
       CASE WHEN game_id IS NULL THEN 'none' WHEN lower(game_id) = term THEN 'exact' ELSE 'prefix' END AS match_kind,
       game_id, white_player, black_player, status, winner_pretty, duration
FROM asked LEFT JOIN game_card ON starts_with(lower(game_id), term)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY match_kind, game_id, status, winner_pretty) = 1
