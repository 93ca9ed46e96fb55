WITH trips AS (
  SELECT PULocationID AS location_id, lpep_pickup_datetime AS a, lpep_dropoff_datetime AS b FROM green_trips
  UNION ALL SELECT PULocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL SELECT PUlocationID, pickup_datetime, dropOff_datetime FROM fhv_trips
),
spans AS (
  SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, a), b - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS q
  FROM trips WHERE a < b
),
at_instant AS (
  SELECT i.location_id, i.q, i.instant, count(*) AS n
  FROM (SELECT DISTINCT location_id, q, greatest(a, q) AS instant FROM spans) i
  JOIN spans s ON s.location_id IS NOT DISTINCT FROM i.location_id AND s.q = i.q AND s.a <= i.instant AND i.instant < s.b
  GROUP BY ALL
),
peaks AS (SELECT location_id, q, max(n) AS peak_cars FROM at_instant GROUP BY ALL),
counts AS (SELECT location_id, q, count(*) AS cars FROM spans GROUP BY ALL)
SELECT c.location_id, c.q AS quarter_start, c.cars, p.peak_cars
FROM counts c JOIN peaks p ON p.location_id IS NOT DISTINCT FROM c.location_id AND p.q = c.q
