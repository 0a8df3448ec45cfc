SELECT m.minutes::BIGINT AS minutes,
  count(*) FILTER (WHERE dep_delay >= m.minutes)::BIGINT AS num_flights,
  count(*)::BIGINT AS total_flights
FROM flights, (VALUES (10), (15), (20)) AS m(minutes)
GROUP BY m.minutes
