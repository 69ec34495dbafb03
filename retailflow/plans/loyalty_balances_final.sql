-- Final points and purchase count per customer name.
SELECT coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS customerId,
  count(*) AS purchases,
  CAST(sum(CASE WHEN isnan(price * quantity) THEN 0
       ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER) END) AS BIGINT)
    AS totalRewardPoints
FROM purchase_rows
GROUP BY 1
