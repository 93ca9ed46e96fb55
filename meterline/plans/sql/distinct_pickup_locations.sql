SELECT DISTINCT PULocationID FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2023-06-01 00:00:00'
  AND lpep_pickup_datetime <= TIMESTAMP '2023-06-30 00:00:00'
