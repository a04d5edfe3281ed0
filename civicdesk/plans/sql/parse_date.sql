SELECT * FROM extract_paths
WHERE field_path IN ('created_at', 'date_creation', 'event_date', 'created', 'date_signalement')
