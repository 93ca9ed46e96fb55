WITH {staged_green},
{staged_yellow},
r AS (
  SELECT 'stg_green' AS model, 'unique' AS rule, 'tripid' AS column_name, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM stg_green WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stg_green', 'not_null', 'tripid', 'warn', (SELECT count(*) FROM stg_green WHERE tripid IS NULL)
  UNION ALL
  SELECT 'stg_green', 'relationships', 'pickup_locationid', 'warn',
         (SELECT count(*) FROM stg_green WHERE pickup_locationid IS NOT NULL
            AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL
  SELECT 'stg_green', 'relationships', 'dropoff_locationid', 'error',
         (SELECT count(*) FROM stg_green WHERE dropoff_locationid IS NOT NULL
            AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL
  SELECT 'stg_green', 'accepted_values', 'payment_type', 'warn',
         (SELECT count(DISTINCT payment_type) FROM stg_green WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL
  SELECT 'stg_yellow' AS model, 'unique' AS rule, 'tripid' AS column_name, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM stg_yellow WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stg_yellow', 'not_null', 'tripid', 'warn', (SELECT count(*) FROM stg_yellow WHERE tripid IS NULL)
  UNION ALL
  SELECT 'stg_yellow', 'relationships', 'pickup_locationid', 'warn',
         (SELECT count(*) FROM stg_yellow WHERE pickup_locationid IS NOT NULL
            AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL
  SELECT 'stg_yellow', 'relationships', 'dropoff_locationid', 'warn',
         (SELECT count(*) FROM stg_yellow WHERE dropoff_locationid IS NOT NULL
            AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL
  SELECT 'stg_yellow', 'accepted_values', 'payment_type', 'warn',
         (SELECT count(DISTINCT payment_type) FROM stg_yellow WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6))
)
SELECT model, rule, column_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM r
