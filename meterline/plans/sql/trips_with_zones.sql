SELECT g.VendorID, g.lpep_pickup_datetime, g.lpep_dropoff_datetime, g.PULocationID, g.DOLocationID,
       g.tip_amount, g.total_amount,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
