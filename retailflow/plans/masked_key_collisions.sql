-- Masked keys used by two or more distinct accounts.
WITH k AS (
  SELECT customerId,
    CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) >= 4
         THEN 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
         ELSE 'xxxx' END AS key
  FROM purchase_rows)
SELECT key, count(DISTINCT customerId) AS accounts, count(*) AS purchases
FROM k GROUP BY key HAVING count(DISTINCT customerId) >= 2
