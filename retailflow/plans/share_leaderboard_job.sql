-- Top five per industry after collapsing equal volumes to the smallest symbol.
WITH t AS (SELECT DISTINCT seq, symbol, shares, industry FROM share_ticks WHERE action = 'trade'),
first_trade AS (
  SELECT symbol, industry FROM t
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq) = 1),
v AS (
  SELECT t.symbol, CAST(coalesce(sum(t.shares), 0) AS BIGINT) AS shares, any_value(f.industry) AS industry
  FROM t JOIN first_trade f ON t.symbol = f.symbol GROUP BY t.symbol),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY industry, shares ORDER BY symbol) = 1),
r AS (SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS INTEGER) AS rank,
        symbol, shares FROM c)
SELECT * FROM r WHERE rank <= 5
