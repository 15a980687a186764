-- Interpolated 1st and 99th percentiles of quantity and price over the lines kept for prediction.
WITH kept AS (
    SELECT * FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0
),
q AS (
    SELECT 'quantity' AS column_name, quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS q01,
           quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS q99 FROM kept
    UNION ALL
    SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM kept
)
SELECT column_name, q01, q99, q01 - 1.5 * (q99 - q01) AS low_limit, q99 + 1.5 * (q99 - q01) AS up_limit FROM q
