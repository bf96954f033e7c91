WITH marked AS (
    SELECT *, NOT coalesce(lag(color) OVER feed IS NOT NULL AND lag(game_id) OVER feed = game_id, false) AS opens,
           lag((last_move, wc, bc)) OVER feed IS NOT DISTINCT FROM (last_move, wc, bc) AS repeats
    FROM move_history
    WINDOW feed AS (PARTITION BY feed_id ORDER BY seq)
), fetches AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY feed_id ORDER BY seq) AS fetch_no
    FROM marked
    WHERE color IS NOT NULL AND game_id IS NOT NULL
), best AS (
    SELECT feed_id, fetch_no
    FROM fetches
    GROUP BY game_id, feed_id, fetch_no
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, feed_id DESC, fetch_no DESC) = 1
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY seq) AS ply, feed_id, seq, last_move, wc, bc
FROM fetches JOIN best USING (feed_id, fetch_no)
WHERE opens OR NOT repeats
