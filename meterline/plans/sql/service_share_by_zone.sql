WITH t AS (
  SELECT 'y' AS s, PULocationID AS id, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'g', PULocationID, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'f', PUlocationID, pickup_datetime FROM fhv_trips
)
SELECT id AS location_id, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, any_value(Borough) AS borough, any_value(Zone) AS zone,
       count(*) FILTER (s = 'y') AS yellow_trips, count(*) FILTER (s = 'g') AS green_trips, count(*) FILTER (s = 'f') AS fhv_trips,
       count(*) FILTER (s = 'f') / count(*) AS fhv_share
FROM t LEFT JOIN taxi_zones ON id = LocationID WHERE pickup IS NOT NULL GROUP BY ALL
