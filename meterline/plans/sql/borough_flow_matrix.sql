WITH t AS (
  SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID, total_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID, DOLocationID, total_amount FROM yellow_trips
)
SELECT t.service, CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS month,
       pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
       count(*) AS trips, sum(t.total_amount) AS total_amount
FROM t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY t.service, date_trunc('month', t.pickup_datetime), pz.Borough, dz.Borough
