SELECT * FROM process_raw_zone ORDER BY ALL NULLS FIRST LIMIT 5
