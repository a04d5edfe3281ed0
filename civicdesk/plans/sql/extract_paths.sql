SELECT _id, field_path, sent, value FROM field_candidates WHERE sent IS NOT NULL
