-- Tier of each purchase's own points: high at 50 or more.
WITH r AS (
  SELECT seq,
    coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS customerId,
    CAST(CASE WHEN isnan(price * quantity) THEN 0
         ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END AS BIGINT)
      AS totalRewardPoints
  FROM purchase_rows)
SELECT seq, customerId, totalRewardPoints,
  CASE WHEN totalRewardPoints >= 50 THEN 'high' ELSE 'low' END AS tier
FROM r
