-- uses: game_report
SELECT coalesce(COLUMNS(*)::VARCHAR, '—') FROM game_report
