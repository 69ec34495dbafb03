-- One buying pattern per purchase.
SELECT seq, zipCode, itemPurchased AS item, purchaseDate AS date,
  CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) AS amount
FROM purchase_rows
