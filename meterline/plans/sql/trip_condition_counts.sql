SELECT count(*) AS trip_rows,
       count_if(passenger_count = 0) AS zero_passengers,
       count_if(trip_distance = 0) AS zero_distance
FROM green_trips
