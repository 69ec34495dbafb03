-- Running points per account, starting from the saved balance.
WITH r AS (
  SELECT seq, customerId,
    CASE WHEN isnan(price * quantity) THEN 0
         ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END
      AS currentRewardPoints
  FROM purchase_rows WHERE customerId IS NOT NULL)
SELECT r.seq, r.customerId, r.currentRewardPoints,
  CAST(coalesce(b.totalRewardPoints, 0) + sum(r.currentRewardPoints) OVER (PARTITION BY r.customerId ORDER BY r.seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS totalRewardPoints
FROM r LEFT JOIN reward_balances b ON r.customerId = b.customerId
