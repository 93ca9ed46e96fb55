WITH {typed_bars},
closes AS (SELECT Org, Date, CASE WHEN min(Close) = max(Close) THEN min(Close) END AS close FROM bars GROUP BY Org, Date),
returns AS (
  SELECT Org, Date, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r FROM closes
  WINDOW w AS (PARTITION BY Org ORDER BY Date)
),
daily AS (SELECT gics_sector, Date, count(r) AS symbols, avg(r) AS sector_return
          FROM returns JOIN companies ON Org = symbol GROUP BY gics_sector, Date)
SELECT gics_sector, Date, symbols, sector_return,
       100 * product(1 + coalesce(sector_return, 0)) OVER (PARTITION BY gics_sector ORDER BY Date) AS index_level
FROM daily
