SELECT fl_date,
  (('0x' || substr(md5('13:' || strftime(fl_date, '%Y-%m-%d')), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0 < 0.2 AS holdout
FROM days WHERE bucket < 70
