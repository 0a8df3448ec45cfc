SELECT airport_seq_id, airport_id, airport, latitude, longitude, airport_is_closed
FROM airports WHERE airport_country_name = 'United States' AND airport_is_latest = 1
