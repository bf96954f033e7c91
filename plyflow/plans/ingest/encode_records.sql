SELECT feed_id, seq,
       to_json(struct_pack(game_id, player, rating, last_move, color, status, winner))::VARCHAR AS payload
FROM move_history
