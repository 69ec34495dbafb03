-- Every purchase with its masked-card key.
SELECT seq,
  CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) >= 4
       THEN 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
       ELSE 'xxxx' END AS key
FROM purchase_rows
