SELECT TRY_CAST(trim(year) AS BIGINT) AS year, TRY_CAST(trim(month) AS BIGINT) AS month,
  count(*)::BIGINT AS num_rows
FROM flight_records
WHERE TRY_CAST(trim(year) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(month) AS BIGINT) IS NOT NULL
GROUP BY 1, 2
