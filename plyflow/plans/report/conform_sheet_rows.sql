WITH trimmed AS (
    SELECT row_no, game_id, player, (wc IS NOT NULL)::INTEGER + (bc IS NOT NULL)::INTEGER AS n_written,
           list_transform([color, wc, bc],
                          lambda v: regexp_replace(v, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS texts
    FROM sheet_rows
), typed AS (
    SELECT *, CASE lower(texts[1])[1] WHEN 'w' THEN 'white' WHEN 'b' THEN 'black' END AS side,
           list_transform(texts[2:3],
                          lambda v: CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                          AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END) AS clocks
    FROM trimmed
)
SELECT row_no, game_id, player, side, clocks[1] AS wc, clocks[2] AS bc,
       (n_written - list_count(clocks))::INTEGER AS n_bad_clocks,
       game_id IS NOT NULL AND player IS NOT NULL AND side IS NOT NULL AS names_player,
       game_id IS NOT NULL AND list_count(clocks) = 2 AS times_game
FROM typed
