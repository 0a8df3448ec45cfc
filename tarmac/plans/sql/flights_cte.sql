flights AS (
  SELECT
    fl_date,
    CASE WHEN trim(reporting_airline) = '' THEN NULL ELSE reporting_airline END AS unique_carrier,
    CASE WHEN trim(origin_airport_seq_id) = '' THEN NULL ELSE origin_airport_seq_id END AS origin_airport_seq_id,
    CASE WHEN trim(origin) = '' THEN NULL ELSE origin END AS origin,
    CASE WHEN trim(dest_airport_seq_id) = '' THEN NULL ELSE dest_airport_seq_id END AS dest_airport_seq_id,
    CASE WHEN trim(dest) = '' THEN NULL ELSE dest END AS dest,
    CASE WHEN trim(crs_dep_time) = '' THEN NULL ELSE lpad(trim(crs_dep_time), 4, '0') END AS crs_dep_time,
    CASE WHEN trim(dep_time) = '' THEN NULL ELSE lpad(trim(dep_time), 4, '0') END AS dep_time,
    CASE WHEN trim(wheels_off) = '' THEN NULL ELSE lpad(trim(wheels_off), 4, '0') END AS wheels_off,
    CASE WHEN trim(wheels_on) = '' THEN NULL ELSE lpad(trim(wheels_on), 4, '0') END AS wheels_on,
    CASE WHEN trim(crs_arr_time) = '' THEN NULL ELSE lpad(trim(crs_arr_time), 4, '0') END AS crs_arr_time,
    CASE WHEN trim(arr_time) = '' THEN NULL ELSE lpad(trim(arr_time), 4, '0') END AS arr_time,
    TRY_CAST(trim(dep_delay) AS DOUBLE) AS dep_delay,
    TRY_CAST(trim(taxi_out) AS DOUBLE) AS taxi_out,
    TRY_CAST(trim(taxi_in) AS DOUBLE) AS taxi_in,
    TRY_CAST(trim(arr_delay) AS DOUBLE) AS arr_delay,
    coalesce(trim(cancelled) = '1.00', false) AS cancelled,
    coalesce(trim(diverted) = '1.00', false) AS diverted,
    TRY_CAST(trim(distance) AS DOUBLE) AS distance
  FROM flight_records
),
days AS (
  SELECT DISTINCT fl_date,
    (('0x' || substr(md5(strftime(fl_date, '%Y-%m-%d')), 1, 8))::UBIGINT % 100)::BIGINT AS bucket
  FROM flights WHERE fl_date IS NOT NULL
)
