-- Every day's volumes up to its end, one symbol per volume, ranked per industry.
WITH t AS (SELECT DISTINCT seq, symbol, shares, industry, traded_at::DATE AS day FROM share_ticks WHERE action = 'trade'),
s AS (SELECT symbol, arg_min_null(industry, seq) AS industry, min(day) AS since FROM t GROUP BY symbol),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM t),
v AS (
  SELECT s.symbol, s.industry, d.day, coalesce(sum(t.shares), 0)::BIGINT AS shares
  FROM s JOIN days d ON d.day >= s.since JOIN t ON t.symbol = s.symbol AND t.day <= d.day
  GROUP BY ALL),
one AS (SELECT industry, day, shares, min(symbol) AS symbol FROM v GROUP BY ALL),
ranked AS (
  SELECT industry, day, row_number() OVER (PARTITION BY industry, day ORDER BY shares DESC)::INT AS rank, symbol, shares
  FROM one QUALIFY rank <= 5)
SELECT r.industry, r.day, r.rank, r.symbol, r.shares, p.rank AS previousRank
FROM ranked r LEFT JOIN ranked p ON p.symbol = r.symbol AND p.day = r.day - 1
