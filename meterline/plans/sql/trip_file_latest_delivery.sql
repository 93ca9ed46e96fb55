SELECT file_name, max(d).service AS service, max(d).file_format AS file_format, max(d).landed_at AS landed_at,
       count(DISTINCT d) AS deliveries
FROM (SELECT file_name, {'landed_at': landed_at, 'file_format': file_format, 'service': service} AS d FROM trip_files)
GROUP BY file_name
