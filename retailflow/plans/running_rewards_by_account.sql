-- Running points per customer account in arrival order.
WITH r AS (
  SELECT seq, customerId,
    CASE WHEN isnan(price * quantity) THEN 0
         ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END
      AS currentRewardPoints
  FROM purchase_rows WHERE customerId IS NOT NULL)
SELECT seq, customerId, currentRewardPoints,
  CAST(sum(currentRewardPoints) OVER (PARTITION BY customerId ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS totalRewardPoints
FROM r
