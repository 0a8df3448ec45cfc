SELECT unique_carrier,
  (((TRY_CAST(substr(crs_dep_time, 1, 2) AS INTEGER) % 24) + 24) % 24)::BIGINT AS dep_hour,
  count(*)::BIGINT AS num_flights,
  (count(*) FILTER (WHERE arr_delay < 15))::BIGINT AS num_ontime,
  (count(*) FILTER (WHERE arr_delay < 15))::DOUBLE / count(*) AS frac_ontime
FROM flights
WHERE arr_delay IS NOT NULL
GROUP BY 1, 2
