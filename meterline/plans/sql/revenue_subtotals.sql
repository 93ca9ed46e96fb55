WITH trips AS (
  SELECT 'green' AS service, PULocationID, lpep_pickup_datetime AS pickup, total_amount FROM green_trips
  UNION ALL SELECT 'yellow', PULocationID, tpep_pickup_datetime, total_amount FROM yellow_trips
),
named AS (
  SELECT service, Borough AS borough, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month,
         CASE WHEN CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') THEN total_amount END AS total_amount
  FROM trips LEFT JOIN taxi_zones ON PULocationID = LocationID
)
SELECT service, borough, pickup_month, grouping(service) = 1 AS all_services, grouping(borough) = 1 AS all_boroughs,
       grouping(pickup_month) = 1 AS all_months, count(*) AS trips, sum(total_amount) AS total_amount
FROM named GROUP BY CUBE (service, borough, pickup_month)
