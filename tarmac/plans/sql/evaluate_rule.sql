WITH f AS (
  SELECT flights.* FROM flights JOIN days USING (fl_date) WHERE days.bucket >= 70
    AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
), c AS (
  SELECT 'all' AS mode,
    count(*) FILTER (WHERE dep_delay < 16 AND arr_delay < 15)::BIGINT AS correct_nocancel,
    count(*) FILTER (WHERE dep_delay < 16 AND arr_delay >= 15)::BIGINT AS wrong_nocancel,
    count(*) FILTER (WHERE dep_delay >= 16 AND arr_delay < 15)::BIGINT AS wrong_cancel,
    count(*) FILTER (WHERE dep_delay >= 16 AND arr_delay >= 15)::BIGINT AS correct_cancel
  FROM f
  UNION ALL
  SELECT 'marginal',
    count(*) FILTER (WHERE dep_delay = 15 AND arr_delay < 15)::BIGINT,
    count(*) FILTER (WHERE dep_delay = 15 AND arr_delay >= 15)::BIGINT,
    count(*) FILTER (WHERE dep_delay = 16 AND arr_delay < 15)::BIGINT,
    count(*) FILTER (WHERE dep_delay = 16 AND arr_delay >= 15)::BIGINT
  FROM f
)
SELECT mode, correct_nocancel, wrong_nocancel, wrong_cancel, correct_cancel,
  correct_nocancel::DOUBLE / nullif(correct_nocancel + wrong_nocancel, 0) AS nocancel_rate,
  correct_cancel::DOUBLE / nullif(correct_cancel + wrong_cancel, 0) AS cancel_rate
FROM c
