SELECT feed_id, seq, ingest_ts, payload FROM feed_messages
