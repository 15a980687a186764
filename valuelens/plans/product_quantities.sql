-- Units per description over the uncleaned lines.
SELECT description, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM invoice_lines WHERE description IS NOT NULL GROUP BY description
