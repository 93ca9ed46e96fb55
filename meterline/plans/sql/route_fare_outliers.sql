WITH trips AS (
  SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, source_file FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, source_file FROM yellow_trips
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY fare_amount) AS place,
         count(*) OVER (PARTITION BY PULocationID, DOLocationID) AS route_trips
  FROM trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan')
), judged AS (
  SELECT *, min(CASE WHEN 2 * place >= route_trips THEN fare_amount END) OVER (PARTITION BY PULocationID, DOLocationID) AS usual_fare
  FROM numbered
)
SELECT service, pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, usual_fare, route_trips, source_file
FROM judged WHERE route_trips >= 20 AND fare_amount > 4 * usual_fare
