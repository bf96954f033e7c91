SELECT feed_id, seq, coalesce(ingest_ts, current_localtimestamp()) AS ingest_ts FROM feed_messages
