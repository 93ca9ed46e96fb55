SELECT *, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
