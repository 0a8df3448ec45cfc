SELECT thresh, true_positives, false_positives, false_negatives, true_negatives, total,
  round((true_positives + true_negatives)::DOUBLE / nullif(total, 0), 2) AS accuracy,
  round(false_negatives::DOUBLE / nullif(true_positives + false_negatives, 0), 2) AS fnr,
  round(false_positives::DOUBLE / nullif(true_negatives + false_positives, 0), 2) AS fpr,
  round(false_positives::DOUBLE / nullif(true_positives + false_positives, 0), 2) AS fdr,
  round(false_negatives::DOUBLE / nullif(false_negatives + true_negatives, 0), 2) AS fo_r
FROM (
  SELECT t.thresh::BIGINT AS thresh,
    count(*) FILTER (WHERE dep_delay < t.thresh AND arr_delay < 15)::BIGINT AS true_positives,
    count(*) FILTER (WHERE dep_delay < t.thresh AND arr_delay >= 15)::BIGINT AS false_positives,
    count(*) FILTER (WHERE dep_delay >= t.thresh AND arr_delay < 15)::BIGINT AS false_negatives,
    count(*) FILTER (WHERE dep_delay >= t.thresh AND arr_delay >= 15)::BIGINT AS true_negatives,
    count(*)::BIGINT AS total
  FROM flights, (VALUES (5), (10), (11), (12), (13), (15), (20)) AS t(thresh)
  WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
  GROUP BY t.thresh
) s
