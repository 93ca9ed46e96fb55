WITH t AS (
  SELECT 'green' AS service, PULocationID, DOLocationID FROM green_trips
  UNION ALL
  SELECT 'yellow', PULocationID, DOLocationID FROM yellow_trips
),
ids AS (
  SELECT service, 'pickup' AS role, PULocationID AS location_id FROM t
  UNION ALL
  SELECT service, 'dropoff', DOLocationID FROM t
)
SELECT service, role, location_id, count(*) AS trips
FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY service, role, location_id
