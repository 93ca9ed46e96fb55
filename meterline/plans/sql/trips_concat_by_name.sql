SELECT 'green' AS service, * EXCLUDE (source_file) FROM green_trips
UNION ALL BY NAME
SELECT 'yellow' AS service, * EXCLUDE (source_file) FROM yellow_trips
