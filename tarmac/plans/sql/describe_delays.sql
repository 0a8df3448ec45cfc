WITH long AS (
  SELECT 'dep_delay' AS column_name, dep_delay AS v FROM flights
  UNION ALL SELECT 'taxi_out', taxi_out FROM flights
  UNION ALL SELECT 'taxi_in', taxi_in FROM flights
  UNION ALL SELECT 'arr_delay', arr_delay FROM flights
  UNION ALL SELECT 'distance', distance FROM flights
)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
  min(v) AS min, max(v) AS max,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
FROM long GROUP BY column_name
