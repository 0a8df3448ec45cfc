SELECT unique_carrier,
  count(dep_delay)::BIGINT AS dep_count, count(arr_delay)::BIGINT AS arr_count,
  sum(dep_delay) AS dep_sum, sum(arr_delay) AS arr_sum,
  sum(dep_delay) / nullif(count(dep_delay), 0) AS avg_dep_delay,
  sum(arr_delay) / nullif(count(arr_delay), 0) AS avg_arr_delay
FROM flights
GROUP BY unique_carrier
