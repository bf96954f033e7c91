WITH decoded AS (
    SELECT DISTINCT *, TRY(decode(msg_key)) AS key_text, TRY(decode(msg_value)) AS payload FROM topic_records
)
SELECT partition_no, msg_offset AS seq, coalesce(key_text, partition_no::VARCHAR) AS feed_id,
       broker_ts AS ingest_ts, payload,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN payload IS NULL THEN 'bad_utf8' END AS problem
FROM decoded
