SELECT fl_date, bucket < 70 AS is_train_day FROM days
