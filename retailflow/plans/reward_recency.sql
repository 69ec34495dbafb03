-- Whole days since the account's previous purchase, by purchase time.
WITH r AS (
  SELECT seq, customerId, price * quantity AS purchaseTotal,
    CASE WHEN isnan(price * quantity) THEN 0
         ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END
      AS currentRewardPoints,
    purchaseDate,
    lag(purchaseDate) OVER (PARTITION BY customerId, purchaseDate IS NULL ORDER BY purchaseDate, seq) AS previous
  FROM purchase_rows WHERE customerId IS NOT NULL)
SELECT seq, customerId, purchaseTotal, currentRewardPoints,
  CAST(floor((epoch_us(purchaseDate) - epoch_us(previous)) / 86400000000) AS INTEGER) AS daysFromLastPurchase
FROM r
