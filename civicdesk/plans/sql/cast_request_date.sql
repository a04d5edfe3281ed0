SELECT id, date, date_demande FROM dated_raw WHERE date_demande IS NOT NULL
