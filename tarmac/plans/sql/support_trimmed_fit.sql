WITH g AS (
  SELECT dep_delay, count(arr_delay) AS numflights, avg(arr_delay) AS arrival_delay
  FROM flights WHERE dep_delay IS NOT NULL GROUP BY dep_delay
), total AS (SELECT count(*) AS n FROM flights),
cuts AS (SELECT * FROM (VALUES (0), (10), (50), (100), (370), (500), (1000), (3650), (5000)) t(thresh))
SELECT cuts.thresh::BIGINT AS thresh,
  (max(total.n) - coalesce(sum(g.numflights) FILTER (WHERE g.numflights > cuts.thresh), 0))::BIGINT AS num_removed,
  round(avg(g.arrival_delay * g.numflights) FILTER (WHERE g.numflights > cuts.thresh)
    / nullif(avg(g.dep_delay * g.numflights) FILTER (WHERE g.numflights > cuts.thresh), 0), 2) AS lm
FROM cuts CROSS JOIN total CROSS JOIN g
GROUP BY cuts.thresh
