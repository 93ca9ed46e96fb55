bars AS (
  SELECT nullif(regexp_extract(path, '(?:^|/)raw/([^/]+)/', 1), '') AS Org,
         CAST(try_strptime(split_part(trim(Date), ' ', 1), '%Y-%m-%d') AS DATE) AS Date,
         CASE WHEN (CAST(Open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Open END AS Open,
         CASE WHEN (CAST(High AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE High END AS High,
         CASE WHEN (CAST(Low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Low END AS Low,
         CASE WHEN (CAST(Close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Close END AS Close,
         CAST(Volume AS BIGINT) AS Volume,
         CAST(Dividends AS DOUBLE) AS Dividends,
         CAST(StockSplits AS DOUBLE) AS StockSplits
  FROM price_bars
)
