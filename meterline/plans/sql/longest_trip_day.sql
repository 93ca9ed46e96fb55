WITH d AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
         max(date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime)) AS max_duration_seconds
  FROM green_trips GROUP BY 1
)
SELECT pickup_date, max_duration_seconds FROM d
WHERE max_duration_seconds IS NOT NULL
ORDER BY max_duration_seconds DESC, pickup_date ASC NULLS LAST
LIMIT 1
