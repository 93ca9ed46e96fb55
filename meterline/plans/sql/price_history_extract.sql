WITH {typed_bars}
SELECT Org, CAST(year(Date) AS INTEGER) AS year, Date, Open, High, Low, Close, Volume, Dividends, StockSplits
FROM bars
WHERE Date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
