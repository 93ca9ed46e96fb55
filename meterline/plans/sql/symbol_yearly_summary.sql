WITH price_bars AS (SELECT DISTINCT * FROM price_bars),
{typed_bars},
u AS (SELECT * FROM bars)
SELECT Org, CAST(year(Date) AS INTEGER) AS year,
       min(Date) AS first_date, max(Date) AS last_date,
       count(DISTINCT Date) AS trading_days,
       min(Low) AS low, max(High) AS high,
       CAST(sum(Volume) AS BIGINT) AS volume,
       sum(Dividends) AS dividends,
       count(DISTINCT CASE WHEN StockSplits > 0 THEN Date END) AS splits
FROM u GROUP BY Org, year(Date)
