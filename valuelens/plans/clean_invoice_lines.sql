-- Invoice lines after the standard cleaning, with the exact line total (DuckDB dialect).
WITH kept AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2)) AS amount
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
)
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       ingested_at, CAST(amount AS DOUBLE) AS line_total
FROM kept
