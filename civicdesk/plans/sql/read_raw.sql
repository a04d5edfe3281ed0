SELECT * EXCLUDE (date_demande) FROM dated_raw
