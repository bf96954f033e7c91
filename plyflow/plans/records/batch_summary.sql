-- uses: json_records
WITH fields AS (
    SELECT record ->> '$.status' AS status,
           CASE WHEN json_type(record, '$.moves') = 'VARCHAR' THEN record ->> '$.moves' END AS moves
    FROM json_records
)
SELECT status, count(*) AS nb_games,
       (SELECT avg(contains(moves, ' ')::INTEGER) FROM fields) AS avg_moves,
       (SELECT avg(len(regexp_extract_all(moves, '[^\s\v]+'))) FROM fields) AS avg_move_count
FROM fields
GROUP BY status
