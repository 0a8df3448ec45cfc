SELECT origin, dep_delay, arr_delay, num_flights,
  row_number() OVER (ORDER BY dep_delay DESC NULLS LAST, origin ASC)::BIGINT AS rank
FROM (
  SELECT origin, avg(dep_delay) AS dep_delay, avg(arr_delay) AS arr_delay,
    count(arr_delay)::BIGINT AS num_flights
  FROM flights GROUP BY origin
) WHERE num_flights > 3650
