WITH {typed_bars},
days AS (
  SELECT Org, Date, count(*) AS n FROM (SELECT DISTINCT Org, Date, Open, High, Low, Close, Volume FROM bars) GROUP BY Org, Date
), landed AS (
  SELECT Org, year(Date) AS year, count(*) AS landed_bars FROM bars GROUP BY Org, year(Date)
)
SELECT days.Org, CAST(year(Date) AS INTEGER) AS year, any_value(landed_bars) AS landed_bars, CAST(sum(n) AS BIGINT) AS report_bars,
       count(*) AS days, count(*) FILTER (WHERE n > 1) AS revised_days, min(Date) AS first_date, max(Date) AS last_date
FROM days JOIN landed ON days.Org = landed.Org AND year(Date) = landed.year
GROUP BY days.Org, year(Date)
