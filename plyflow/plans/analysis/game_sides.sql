-- One row per named side of each current game.
-- uses: current_games
SELECT *, CASE WHEN outcome = color THEN 1.0 WHEN outcome = 'draw' THEN 0.5 WHEN outcome <> color THEN 0.0 END::DOUBLE
              AS points
FROM (SELECT *, unnest(['white', 'black']) AS color, unnest([white_player, black_player]) AS player,
             unnest([black_player, white_player]) AS opponent
      FROM current_games)
WHERE player IS NOT NULL
