WITH t AS (
  SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, PULocationID, fare_amount,
         tip_amount, total_amount, passenger_count, trip_distance FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID, fare_amount,
         tip_amount, total_amount, passenger_count, trip_distance FROM yellow_trips
)
SELECT service, PULocationID AS pickup_zone_id,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       count(*) AS trips, sum(fare_amount) AS fare, sum(tip_amount) AS tips, sum(total_amount) AS total,
       avg(passenger_count) AS avg_passengers,
       avg(CASE WHEN (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trip_distance END) AS avg_distance
FROM t GROUP BY service, PULocationID, date_trunc('month', pickup_datetime)
