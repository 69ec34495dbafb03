-- Top five per industry of volumes traded since each symbol's last withdraw.
WITH t AS (SELECT DISTINCT seq, symbol, shares, industry, action FROM share_ticks),
per_symbol AS (
  SELECT symbol,
    max(CASE WHEN action = 'withdraw' THEN seq END) AS withdrawn_at,
    max(seq) AS last_seq
  FROM t GROUP BY symbol),
first_row AS (
  SELECT symbol, industry FROM t
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq) = 1),
last_row AS (
  SELECT symbol, action FROM t
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1),
v AS (
  SELECT p.symbol, f.industry,
    CAST(coalesce(sum(CASE WHEN t.action = 'trade' AND (p.withdrawn_at IS NULL OR t.seq > p.withdrawn_at)
                           THEN t.shares END), 0) AS BIGINT) AS shares
  FROM per_symbol p JOIN t ON t.symbol = p.symbol
  JOIN first_row f ON f.symbol = p.symbol
  JOIN last_row l ON l.symbol = p.symbol
  WHERE l.action <> 'withdraw'
  GROUP BY p.symbol, f.industry),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY industry, shares ORDER BY symbol) = 1),
r AS (SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS INTEGER) AS rank,
        symbol, shares FROM c)
SELECT * FROM r WHERE rank <= 5
