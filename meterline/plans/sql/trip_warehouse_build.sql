WITH {staged_green},
{staged_yellow},
staged AS (
  SELECT 'Green' AS service_type, * FROM stg_green
  UNION ALL
  SELECT 'Yellow', * FROM stg_yellow
), raw AS (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup_datetime, VendorID FROM green_trips
  UNION ALL
  SELECT 'Yellow', tpep_pickup_datetime, VendorID FROM yellow_trips
), raw_months AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS raw_trips,
         count(*) FILTER (WHERE VendorID IS NULL) AS no_vendor_trips,
         count(*) FILTER (WHERE VendorID IS NOT NULL)
           - count(DISTINCT (VendorID, pickup_datetime)) FILTER (WHERE VendorID IS NOT NULL) AS repeated_trips
  FROM raw GROUP BY ALL
), staged_months AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         count(*) FILTER (WHERE NOT known) AS no_zone_trips, count(*) FILTER (WHERE known) AS fact_trips,
         sum(total_amount) FILTER (WHERE known) AS revenue
  FROM (SELECT *, coalesce(pickup_locationid IN (SELECT LocationID FROM taxi_zones)
                  AND dropoff_locationid IN (SELECT LocationID FROM taxi_zones), false) AS known FROM staged)
  GROUP BY ALL
)
SELECT r.service_type, r.pickup_month, raw_trips, no_vendor_trips, repeated_trips,
       coalesce(no_zone_trips, 0) AS no_zone_trips, coalesce(fact_trips, 0) AS fact_trips, revenue
FROM raw_months r LEFT JOIN staged_months s ON r.service_type = s.service_type AND r.pickup_month IS NOT DISTINCT FROM s.pickup_month
