-- Purchases with each card replaced by its mask: fewer than four dash groups
-- (after dropping trailing empty groups) gives 'xxxx', otherwise
-- 'xxxx-xxxx-xxxx-' and the fourth group.
SELECT seq, firstName, lastName, customerId,
  CASE WHEN creditCardNumber IS NULL THEN NULL
       WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) >= 4
       THEN 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
       ELSE 'xxxx' END AS creditCardNumber,
  itemPurchased, department, employeeId, quantity, price, purchaseDate, zipCode, storeId
FROM purchase_rows
