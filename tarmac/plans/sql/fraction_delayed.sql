SELECT count(arr_delay)::BIGINT AS num_known,
  count(*) FILTER (WHERE arr_delay >= 15)::BIGINT AS num_late,
  (count(*) FILTER (WHERE arr_delay >= 15))::DOUBLE / nullif(count(arr_delay), 0) AS fraction
FROM flights
