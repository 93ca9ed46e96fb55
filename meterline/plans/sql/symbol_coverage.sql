WITH b AS (
  SELECT nullif(regexp_extract(path, '(?:^|/)raw/([^/]+)/', 1), '') AS symbol, count(*) AS bar_rows
  FROM price_bars GROUP BY 1
),
c AS (SELECT symbol FROM companies WHERE symbol IS NOT NULL)
SELECT coalesce(c.symbol, b.symbol) AS symbol,
       c.symbol IS NOT NULL AS in_companies,
       CAST(coalesce(b.bar_rows, 0) AS BIGINT) AS bar_rows
FROM c FULL OUTER JOIN (SELECT * FROM b WHERE symbol IS NOT NULL) b ON c.symbol = b.symbol
