-- uses: extract_raw_data
WITH sides AS (
    SELECT game_id, color, player
    FROM extract_raw_data
    WHERE player IS NOT NULL
    GROUP BY game_id, color, player
    QUALIFY row_number() OVER (PARTITION BY game_id, color ORDER BY count(*) DESC, player) = 1
), pairs AS (
    SELECT game_id, any_value(player) FILTER (color = 'white') AS white_player,
           any_value(player) FILTER (color = 'black') AS black_player
    FROM sides
    GROUP BY game_id
), games AS (
    SELECT game_id, count(last_move) AS total_moves, arg_max(status, (feed_id, seq)) AS status,
           lower(regexp_replace(arg_max(winner, (feed_id, seq)), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
               AS winner,
           round_even(arg_min(wc + bc, (feed_id, seq)) - arg_max(wc + bc, (feed_id, seq)), 0)::BIGINT AS seconds
    FROM extract_raw_data
    GROUP BY game_id
)
SELECT row_number() OVER (ORDER BY game_id) AS "position", game_id, white_player, black_player, total_moves, status,
       CASE WHEN winner IN ('white', 'blanc') THEN '⚪ ' || coalesce(white_player, '—')
            WHEN winner IN ('black', 'noir') THEN '⚫ ' || coalesce(black_player, '—')
            WHEN winner IN ('draw', 'nulle', 'null', 'remis', 'remise', 'tie') THEN '½–½'
            ELSE '—' END AS winner_pretty,
       CASE WHEN seconds < 0 THEN '00:00' ELSE printf('%02d:%02d', seconds // 60, seconds % 60) END AS duration
FROM pairs JOIN games USING (game_id)
