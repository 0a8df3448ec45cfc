SELECT dep_delay, avg(arr_delay) AS arrival_delay, stddev_samp(arr_delay) AS stddev_arrival_delay,
  avg(arr_delay) + 0.52 * stddev_samp(arr_delay) AS arr_delay_30
FROM flights WHERE dep_delay IS NOT NULL
GROUP BY dep_delay HAVING count(arr_delay) > 370
