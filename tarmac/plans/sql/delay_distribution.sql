WITH base AS (
  SELECT dep_delay < 10 AS is_early, arr_delay FROM flights
  WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
), g AS (
  SELECT is_early, count(*) AS n, quantile_cont(arr_delay, 0.25) AS q25,
    quantile_cont(arr_delay, 0.5) AS q50, quantile_cont(arr_delay, 0.75) AS q75
  FROM base GROUP BY is_early
), b AS (
  SELECT is_early, (floor(arr_delay / 5) * 5)::DOUBLE AS bin_start, count(*)::BIGINT AS num_flights
  FROM base GROUP BY 1, 2
)
SELECT b.is_early, b.bin_start, b.num_flights, b.num_flights::DOUBLE / g.n AS share, g.q25, g.q50, g.q75
FROM b JOIN g USING (is_early)
