SELECT fl_date,
  CASE WHEN fl_date >= DATE '2019-01-01' THEN 'TEST' WHEN bucket < 95 THEN 'TRAIN' ELSE 'VALIDATE' END AS data_split
FROM days
