WITH t AS (
  SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, total_amount FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, total_amount FROM yellow_trips
)
SELECT service, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(total_amount) AS avg_total
FROM t WHERE pickup_datetime IS NOT NULL
GROUP BY service, isodow(pickup_datetime), hour(pickup_datetime)
