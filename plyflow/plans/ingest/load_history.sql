SELECT * RENAME (ingest_ts AS "timestamp") FROM move_history
