SELECT * FROM read_raw WHERE type IS NOT NULL AND date IS NOT NULL
