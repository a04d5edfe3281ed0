SELECT count(*) AS total_demandes FROM process_raw_zone
