-- The most frequent name on each side of each logged game, with that player's last rating.
SELECT game_id, color, player, arg_max(rating, (feed_id, seq)) AS rating
FROM move_history
WHERE game_id IS NOT NULL AND player IS NOT NULL AND color IN ('white', 'black')
GROUP BY game_id, color, player
QUALIFY row_number() OVER (PARTITION BY game_id, color ORDER BY count(*) DESC, player) = 1
