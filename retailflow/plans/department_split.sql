-- Tools and Books purchases by whole-string, case-insensitive match.
SELECT seq, department,
  CASE WHEN lower(department) = 'tools' THEN 'tools' ELSE 'books' END AS branch
FROM purchase_rows
WHERE lower(department) IN ('tools', 'books')
