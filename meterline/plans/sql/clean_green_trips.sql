SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS rate_code_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, source_file,
       CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_trips
WHERE passenger_count > 0
  AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan')
