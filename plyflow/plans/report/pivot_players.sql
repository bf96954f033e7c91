-- uses: modal_player
SELECT game_id, any_value(player) FILTER (color = 'white') AS white_player,
       any_value(player) FILTER (color = 'black') AS black_player
FROM modal_player
GROUP BY game_id
