SELECT * FROM read_raw ORDER BY ALL NULLS FIRST LIMIT 10
