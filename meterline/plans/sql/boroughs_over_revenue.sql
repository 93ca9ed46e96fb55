SELECT pz.Borough, sum(g.total_amount) AS total_amount
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2023-09-18'
  AND (pz.Borough <> 'Unknown' OR dz.Borough <> 'Unknown')
GROUP BY pz.Borough
HAVING sum(g.total_amount) > 50000
