staged_green_typed AS (
  SELECT CAST(VendorID AS BIGINT) AS vendorid,
         CAST(RatecodeID AS BIGINT) AS ratecodeid,
         CAST(PULocationID AS BIGINT) AS pickup_locationid,
         CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
         lpep_pickup_datetime AS pickup_datetime,
         lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag,
         CAST(passenger_count AS BIGINT) AS passenger_count,
         CASE WHEN (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(trip_distance AS DECIMAL(38,9)) END AS trip_distance,
         CAST(trip_type AS BIGINT) AS trip_type,
         CASE WHEN (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(fare_amount AS DECIMAL(38,9)) END AS fare_amount,
         CASE WHEN (CAST(extra AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(extra AS DECIMAL(38,9)) END AS extra,
         CASE WHEN (CAST(mta_tax AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(mta_tax AS DECIMAL(38,9)) END AS mta_tax,
         CASE WHEN (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(tip_amount AS DECIMAL(38,9)) END AS tip_amount,
         CASE WHEN (CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(tolls_amount AS DECIMAL(38,9)) END AS tolls_amount,
         CASE WHEN (CAST(ehail_fee AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(ehail_fee AS DECIMAL(38,9)) END AS ehail_fee,
         CASE WHEN (CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(improvement_surcharge AS DECIMAL(38,9)) END AS improvement_surcharge,
         CASE WHEN (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(total_amount AS DECIMAL(38,9)) END AS total_amount,
         CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type
  FROM green_trips WHERE VendorID IS NOT NULL
),
staged_green_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendorid, pickup_datetime ORDER BY ratecodeid ASC NULLS FIRST, pickup_locationid ASC NULLS FIRST, dropoff_locationid ASC NULLS FIRST, dropoff_datetime ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, trip_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, ehail_fee ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST) AS _rn
  FROM staged_green_typed
),
stg_green AS (
  SELECT md5(CAST(vendorid AS VARCHAR) || '-' || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_')) AS tripid,
         vendorid, ratecodeid, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
  FROM staged_green_ranked WHERE _rn = 1
)
