-- Highest-seq Tools or Books purchase per masked card.
WITH m AS (
  SELECT *,
    CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) >= 4
         THEN 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
         ELSE 'xxxx' END AS masked
  FROM purchase_rows WHERE lower(department) IN ('tools', 'books'))
SELECT masked AS key, seq, firstName, lastName, customerId, masked AS creditCardNumber,
  itemPurchased, department, employeeId, quantity, price, purchaseDate, zipCode, storeId
FROM m
QUALIFY row_number() OVER (PARTITION BY masked ORDER BY seq DESC) = 1
