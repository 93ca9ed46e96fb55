WITH t AS (
  SELECT 'green' AS service, PULocationID, DOLocationID FROM green_trips
  UNION ALL
  SELECT 'yellow', PULocationID, DOLocationID FROM yellow_trips
)
SELECT service, PULocationID, DOLocationID, count(*) AS trips
FROM t GROUP BY service, PULocationID, DOLocationID
