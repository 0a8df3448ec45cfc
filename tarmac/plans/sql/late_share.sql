SELECT c.m::BIGINT AS min_dep_delay,
  count(*) FILTER (WHERE c.m IS NULL OR dep_delay >= c.m)::BIGINT AS num_flights,
  count(*) FILTER (WHERE (c.m IS NULL OR dep_delay >= c.m) AND NOT coalesce(arr_delay < 15, false))::BIGINT AS num_late,
  (count(*) FILTER (WHERE (c.m IS NULL OR dep_delay >= c.m) AND NOT coalesce(arr_delay < 15, false)))::DOUBLE
    / nullif(count(*) FILTER (WHERE c.m IS NULL OR dep_delay >= c.m), 0) AS late_share
FROM flights, (VALUES (NULL), (10), (15), (20)) AS c(m)
GROUP BY c.m
