-- Running points per customer name in arrival order.
WITH r AS (
  SELECT seq,
    coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS customerId,
    price * quantity AS purchaseTotal,
    CASE WHEN isnan(price * quantity) THEN 0
         ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END
      AS currentRewardPoints
  FROM purchase_rows)
SELECT seq, customerId, purchaseTotal,
  CAST(sum(currentRewardPoints) OVER (PARTITION BY customerId ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS totalRewardPoints,
  currentRewardPoints, 0 AS daysFromLastPurchase
FROM r
