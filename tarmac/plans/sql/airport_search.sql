SELECT airport_seq_id, airport, display_airport_name, display_airport_city_name_full,
  latitude, longitude, airport_is_latest
FROM airports WHERE display_airport_name LIKE '%Regional%'
