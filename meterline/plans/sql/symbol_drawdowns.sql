WITH {typed_bars},
closes AS (SELECT Org, Date, CASE WHEN min(Close) = max(Close) THEN min(Close) END AS close FROM bars GROUP BY Org, Date),
falls AS (SELECT Org, Date, close, max(close) OVER (PARTITION BY Org ORDER BY Date) AS peak FROM closes WHERE close > 0),
troughs AS (
  SELECT Org, Date AS trough, peak AS top, 1 - close / peak AS fall FROM falls
  QUALIFY row_number() OVER (PARTITION BY Org ORDER BY 1 - close / peak DESC, Date) = 1
)
SELECT Org, min(Date) FILTER (fall > 0 AND close = top) AS peak_date, min(Date) FILTER (fall > 0 AND Date = trough) AS trough_date,
       min(Date) FILTER (fall > 0 AND Date > trough AND close >= top) AS recovery_date, any_value(fall) AS max_fall
FROM falls JOIN troughs USING (Org) GROUP BY Org
