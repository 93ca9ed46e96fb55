SELECT VendorID AS id, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips WHERE VendorID = 1
