WITH {staged_green},
{staged_yellow},
u AS (
  SELECT 'Green' AS service_type, * FROM stg_green
  UNION ALL
  SELECT 'Yellow' AS service_type, * FROM stg_yellow
)
SELECT u.service_type, u.tripid, u.vendorid, u.pickup_datetime, u.dropoff_datetime,
       u.pickup_locationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       u.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       u.passenger_count, u.trip_distance, u.fare_amount, u.tip_amount, u.total_amount,
       u.payment_type, u.payment_type_description
FROM u
JOIN taxi_zones pz ON u.pickup_locationid = pz.LocationID
JOIN taxi_zones dz ON u.dropoff_locationid = dz.LocationID
