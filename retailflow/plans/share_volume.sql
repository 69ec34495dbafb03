-- Traded volume per symbol; industry of the symbol's first trade.
WITH t AS (SELECT DISTINCT seq, symbol, shares, industry FROM share_ticks WHERE action = 'trade'),
first_trade AS (
  SELECT symbol, industry FROM t
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq) = 1)
SELECT t.symbol, CAST(coalesce(sum(t.shares), 0) AS BIGINT) AS shares, any_value(f.industry) AS industry
FROM t JOIN first_trade f ON t.symbol = f.symbol
GROUP BY t.symbol
