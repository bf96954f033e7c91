-- uses: followed_messages
SELECT feed_id, seq, turn, color FROM followed_messages WHERE kind = 'move'
