-- uses: channel_entries
WITH polls AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY feed_id ORDER BY polled_ts, snapshot_id) AS poll_before
    FROM channel_snapshots
    WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{')
), sightings AS (
    SELECT e.*, count(*) FILTER (b.game_id IS NULL)
                    OVER (PARTITION BY e.feed_id, e.channel ORDER BY e.polled_ts, e.snapshot_id) AS spell_no
    FROM channel_entries e
    JOIN polls USING (snapshot_id)
    LEFT JOIN channel_entries b ON b.snapshot_id = poll_before AND b.channel = e.channel AND b.game_id = e.game_id
    WHERE e.game_id IS NOT NULL
)
SELECT feed_id, channel, arg_min(snapshot_id, (polled_ts, snapshot_id)) AS first_snapshot_id, game_id,
       min(polled_ts) AS first_ts, max(polled_ts) AS last_ts, count(*) AS n_polls
FROM sightings
GROUP BY feed_id, channel, game_id, spell_no
