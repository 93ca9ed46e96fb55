WITH t AS (
  SELECT 'green' AS service, passenger_count, trip_distance, VendorID FROM green_trips
  UNION ALL
  SELECT 'yellow', passenger_count, trip_distance, VendorID FROM yellow_trips
),
c AS (
  SELECT service, 'zero_passengers' AS rule, count_if(passenger_count = 0) AS failures FROM t GROUP BY service
  UNION ALL
  SELECT service, 'zero_distance', count_if(trip_distance = 0) FROM t GROUP BY service
  UNION ALL
  SELECT service, 'vendor_3_or_4', count_if(VendorID IN (3, 4)) FROM t GROUP BY service
)
SELECT service, rule, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
