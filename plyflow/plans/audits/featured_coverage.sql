-- uses: channel_entries, decode_messages
WITH listed AS (
    SELECT DISTINCT channel, game_id,
           CASE WHEN game_id IN (SELECT id FROM decode_messages) THEN 'published'
                WHEN game_id IN (SELECT game_id FROM game_captures) THEN 'captured' ELSE 'missed' END AS fate
    FROM channel_entries
    WHERE game_id IS NOT NULL
)
SELECT channel, count(*) AS n_listed, count(*) FILTER (fate = 'published') AS n_published,
       count(*) FILTER (fate = 'captured') AS n_captured, count(*) FILTER (fate = 'missed') AS n_missed,
       n_published / n_listed AS coverage
FROM listed
GROUP BY channel
