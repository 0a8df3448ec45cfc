WITH c AS (
  SELECT avg(dep_delay) AS x, avg(arr_delay) AS y FROM flights GROUP BY unique_carrier
), p AS (SELECT * FROM c WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*)::BIGINT AS num_points,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM p
