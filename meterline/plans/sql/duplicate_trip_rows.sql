SELECT 'green' AS service,
       (SELECT count(*) FROM green_trips) AS trip_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trips)) AS distinct_rows,
       (SELECT count(*) FROM green_trips WHERE VendorID IS NOT NULL) AS keyed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime FROM green_trips
                              WHERE VendorID IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'yellow',
       (SELECT count(*) FROM yellow_trips),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)),
       (SELECT count(*) FROM yellow_trips WHERE VendorID IS NOT NULL),
       (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime FROM yellow_trips
                              WHERE VendorID IS NOT NULL))
