WITH {typed_bars}
SELECT DISTINCT Org, Date, Open, High, Low, Close, Volume FROM bars
