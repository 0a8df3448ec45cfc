SELECT origin, num_flights, rank FROM (
  SELECT origin, count(*)::BIGINT AS num_flights,
    row_number() OVER (ORDER BY count(*) DESC, origin ASC)::BIGINT AS rank
  FROM flights GROUP BY origin
) WHERE rank <= 5
