WITH t AS (
  SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, PULocationID, total_amount FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID, total_amount FROM yellow_trips
)
SELECT t.service, z.Borough, CAST(t.pickup_datetime AS DATE) AS pickup_date,
       count(*) AS trips, sum(t.total_amount) AS total_amount
FROM t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY t.service, z.Borough, CAST(t.pickup_datetime AS DATE)
