-- Lines and exact value per invoice over positive-quantity lines.
SELECT invoice, count(*) AS line_count,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_price
FROM invoice_lines WHERE quantity > 0 GROUP BY invoice
