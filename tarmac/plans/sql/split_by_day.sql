SELECT fl_date, bucket,
  CASE WHEN bucket < 60 THEN 'TRAIN' WHEN bucket < 80 THEN 'VALIDATE' ELSE 'TEST' END AS data_split
FROM days
