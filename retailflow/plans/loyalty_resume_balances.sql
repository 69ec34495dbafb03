-- Each account's saved balance plus the points of all its purchases.
WITH points AS (
  SELECT customerId,
    sum(CASE WHEN isnan(price * quantity) THEN 0
             ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END) AS pts
  FROM purchase_rows WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT coalesce(p.customerId, b.customerId) AS customerId,
  CAST(coalesce(b.totalRewardPoints, 0) + coalesce(p.pts, 0) AS BIGINT) AS totalRewardPoints
FROM points p FULL OUTER JOIN reward_balances b ON p.customerId = b.customerId
