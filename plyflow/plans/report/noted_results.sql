-- The results sheet with each winner in its standard spelling.
SELECT * EXCLUDE (folded),
       CASE WHEN folded = 'blanc' THEN 'white' WHEN folded = 'noir' THEN 'black'
            WHEN folded IN ('nulle', 'null', 'remis', 'remise', 'tie') THEN 'draw'
            ELSE coalesce(folded, '') END AS winner
FROM (SELECT *, lower(regexp_replace(winner_side, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS folded
      FROM sheet_results)
