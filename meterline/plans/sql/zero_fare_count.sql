SELECT count_if(fare_amount = 0) AS trips FROM green_trips
