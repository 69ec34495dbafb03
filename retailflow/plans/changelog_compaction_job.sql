-- Records of the last 24 hours, and of the older ones the last per key.
WITH r AS (
  SELECT DISTINCT seq, key, value, arrived_at FROM joined_purchase_log WHERE key IS NOT NULL),
placed AS (
  SELECT *, arrived_at > (SELECT max(arrived_at) FROM r) - INTERVAL 24 HOUR AS recent FROM r)
SELECT seq, key, value, arrived_at, CASE WHEN recent THEN 'recent' ELSE 'base' END AS part
FROM placed
QUALIFY recent OR seq = max(seq) OVER (PARTITION BY key, recent)
