WITH trips AS (
    SELECT 'green' AS service, VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
           passenger_count, trip_distance, total_amount, source_file
    FROM green_trips
    UNION ALL
    SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(tpep_pickup_datetime AS DATE), PULocationID, DOLocationID,
           passenger_count, trip_distance, total_amount, source_file
    FROM yellow_trips)
SELECT *, nullif(concat_ws(',',
    CASE WHEN passenger_count > 0 THEN NULL ELSE 'passengers' END,
    CASE WHEN trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') THEN NULL ELSE 'distance' END,
    CASE WHEN vendor_id IN (3, 4) THEN 'vendor' END), '') AS broken_rules
FROM trips
