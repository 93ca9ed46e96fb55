WITH {typed_bars},
daily AS (
  SELECT Org, Date, CASE WHEN min(Close) = max(Close) THEN min(Close) END AS close
  FROM bars GROUP BY Org, Date
),
prev AS (
  SELECT Org, Date, close,
         lag(Date) OVER (PARTITION BY Org ORDER BY Date) AS prev_date,
         lag(close) OVER (PARTITION BY Org ORDER BY Date) AS prev_close
  FROM daily
)
SELECT Org, Date, close, prev_date, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM prev
