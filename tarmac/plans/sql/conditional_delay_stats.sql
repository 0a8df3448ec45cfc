SELECT dep_delay, avg(arr_delay) AS arrival_delay, stddev_samp(arr_delay) AS stddev_arrival_delay,
  count(arr_delay)::BIGINT AS numflights
FROM flights WHERE dep_delay IS NOT NULL
GROUP BY dep_delay HAVING count(arr_delay) > 370
