-- uses: clock_endpoints
SELECT game_id, greatest(start_wc + start_bc - end_wc - end_bc, 0) AS duration_sec FROM clock_endpoints
