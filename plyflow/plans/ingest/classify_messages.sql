-- uses: decode_messages
SELECT feed_id, seq, kind FROM decode_messages WHERE kind IN ('header', 'move')
