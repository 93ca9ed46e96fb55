WITH {typed_bars},
daily AS (
  SELECT Org, Date, CASE WHEN min(Close) = max(Close) THEN min(Close) END AS close,
         CASE WHEN min(Volume) = max(Volume) THEN min(Volume) END AS volume
  FROM bars GROUP BY Org, Date
)
SELECT d.Org, d.Date, any_value(d.close) AS close, count(*) AS trading_days, min(w.close) AS low_close, max(w.close) AS high_close,
       avg(w.close) AS mean_close, CAST(sum(w.volume) AS BIGINT) AS total_volume
FROM daily d JOIN daily w ON w.Org IS NOT DISTINCT FROM d.Org AND (w.Date BETWEEN d.Date - 29 AND d.Date OR (w.Date IS NULL AND d.Date IS NULL))
GROUP BY d.Org, d.Date
