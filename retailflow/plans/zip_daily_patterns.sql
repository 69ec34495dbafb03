-- Purchases, amount and most frequent item per ZIP code and UTC day.
WITH p AS (
  SELECT zipCode, CAST(purchaseDate AT TIME ZONE 'UTC' AS DATE) AS day, itemPurchased AS item, price * quantity AS amount
  FROM purchase_rows),
items AS (
  SELECT zipCode, day, item, count(*) AS n,
    row_number() OVER (PARTITION BY zipCode, day ORDER BY count(*) DESC, item) AS place
  FROM p WHERE item IS NOT NULL GROUP BY zipCode, day, item),
groups AS (SELECT zipCode, day, count(*) AS purchases, sum(amount) AS amount FROM p GROUP BY zipCode, day)
SELECT g.zipCode, g.day, purchases, amount, item AS topItem, coalesce(n, 0) AS topItemPurchases
FROM groups g LEFT JOIN items i
  ON g.zipCode IS NOT DISTINCT FROM i.zipCode AND g.day IS NOT DISTINCT FROM i.day AND i.place = 1
