-- uses: load_history, extract_raw_data
SELECT *, false AS is_new FROM load_history
UNION ALL
SELECT *, true FROM extract_raw_data ANTI JOIN move_history USING (feed_id, seq)
