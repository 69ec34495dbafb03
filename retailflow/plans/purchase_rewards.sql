-- One reward per purchase: name key, total, points truncated to 32 bits.
SELECT seq,
  coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS customerId,
  price * quantity AS purchaseTotal,
  CAST(CASE WHEN isnan(price * quantity) THEN 0
       ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END AS BIGINT)
    AS totalRewardPoints,
  CASE WHEN isnan(price * quantity) THEN 0
       ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END
    AS currentRewardPoints,
  0 AS daysFromLastPurchase
FROM purchase_rows
