-- uses: key_archive_records
WITH records AS MATERIALIZED (SELECT game_id, payload FROM key_archive_records)
SELECT CASE WHEN json_type(payload, '$.status.name') = 'VARCHAR' THEN payload ->> '$.status.name'
            WHEN json_type(payload, '$.status') = 'VARCHAR' THEN payload ->> '$.status' END AS status,
       count(*) AS nb_games, count(DISTINCT game_id) AS distinct_games
FROM records
GROUP BY ALL
