WITH {typed_bars}
SELECT Org, Date, Volume, High FROM bars WHERE High > 40
