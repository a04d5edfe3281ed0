SELECT * FROM extract_paths WHERE field_path = 'event.timestamp'
