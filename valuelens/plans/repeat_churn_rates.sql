-- Customers, repeat customers and the repeat and churn rates over cleaned lines.
WITH kept AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2)) AS amount
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
totals AS (SELECT customer_id, count(DISTINCT invoice) AS total_transaction FROM kept GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE total_transaction > 1) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE total_transaction > 1) AS DOUBLE) / nullif(count(*), 0) AS repeat_rate,
       1.0 - CAST(count(*) FILTER (WHERE total_transaction > 1) AS DOUBLE) / nullif(count(*), 0) AS churn_rate
FROM totals
