WITH {typed_bars}
SELECT DISTINCT Org, Date, Volume FROM bars WHERE High > 40
