WITH d AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
         max(date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime)) AS max_duration_seconds
  FROM green_trips GROUP BY 1
)
SELECT pickup_date, max_duration_seconds,
       CAST(row_number() OVER (ORDER BY max_duration_seconds DESC NULLS LAST, pickup_date ASC NULLS LAST) AS INTEGER) AS rn
FROM d
