-- uses: followed_messages
SELECT header.id AS game_id, count(*) AS n_checked, count(*) FILTER (color <> shown_color) AS n_drifted,
       min(feed_id) FILTER (color <> shown_color) AS first_feed_id,
       arg_min(seq, (feed_id, seq)) FILTER (color <> shown_color) AS first_seq
FROM followed_messages
WHERE kind = 'move' AND header.id IS NOT NULL AND shown_color IS NOT NULL
GROUP BY header.id
