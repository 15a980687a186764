-- The five best-selling descriptions by units.
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, description) AS INTEGER) AS top_rank,
       description, total_quantity
FROM (SELECT description, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM invoice_lines WHERE description IS NOT NULL GROUP BY description)
ORDER BY total_quantity DESC, description LIMIT 5
