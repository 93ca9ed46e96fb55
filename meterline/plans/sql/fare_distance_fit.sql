WITH t AS (
  SELECT 'green' AS service,
         CASE WHEN (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trip_distance END AS trip_distance
  FROM green_trips
  UNION ALL
  SELECT 'yellow',
         CASE WHEN (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE fare_amount END,
         CASE WHEN (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trip_distance END
  FROM yellow_trips
)
SELECT service, count(*) AS n,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       regr_slope(fare_amount, trip_distance) AS slope,
       regr_r2(fare_amount, trip_distance) AS r2
FROM t
WHERE fare_amount > 0 AND trip_distance > 0
GROUP BY service
