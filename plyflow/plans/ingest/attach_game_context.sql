-- uses: followed_messages
SELECT feed_id, seq, header_seq, header.id AS game_id,
       header.white_player AS white_player, header.black_player AS black_player
FROM followed_messages
