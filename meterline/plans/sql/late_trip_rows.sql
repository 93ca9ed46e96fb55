WITH t AS (
  SELECT 'green' AS service, source_file, lpep_pickup_datetime AS pickup_datetime FROM green_trips
  UNION ALL
  SELECT 'yellow', source_file, tpep_pickup_datetime FROM yellow_trips
)
SELECT service, source_file, count(*) AS trips,
       count_if(pickup_datetime IS NOT NULL
                AND strftime(pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '_(\d{4}-\d{2})\.', 1)) AS off_month,
       count_if(pickup_datetime IS NULL) AS null_pickup
FROM t GROUP BY service, source_file
