-- uses: game_card
SELECT row_number() OVER (ORDER BY game_id, card) AS "position", game_id, card
FROM (SELECT game_id, to_json(c)::VARCHAR AS card FROM game_card c)
