SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2023-09-18 00:00:00'
  AND lpep_dropoff_datetime <= TIMESTAMP '2023-09-18 23:59:59'
