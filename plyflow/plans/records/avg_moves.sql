-- uses: move_count
SELECT avg(nb_moves) AS avg_moves, avg(m.move_count) AS avg_move_count FROM move_count m
