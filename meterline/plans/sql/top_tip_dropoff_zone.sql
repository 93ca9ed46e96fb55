SELECT dz.Zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 161)
  AND CAST(g.lpep_pickup_datetime AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2023-09-30'
GROUP BY dz.Zone
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
LIMIT 1
