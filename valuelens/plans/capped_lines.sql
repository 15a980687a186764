-- Lines kept for prediction with quantity and price capped at their upper limits.
WITH kept AS (
    SELECT * FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0
),
lim AS (
    SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.99) + 1.5 * (quantile_cont(CAST(quantity AS DOUBLE), 0.99) - quantile_cont(CAST(quantity AS DOUBLE), 0.01)) AS q_up,
           quantile_cont(price, 0.99) + 1.5 * (quantile_cont(price, 0.99) - quantile_cont(price, 0.01)) AS p_up
    FROM kept
),
capped AS (
    SELECT invoice, stock_code, description,
           CASE WHEN quantity > q_up THEN q_up ELSE CAST(quantity AS DOUBLE) END AS quantity,
           invoice_date, CASE WHEN price > p_up THEN p_up ELSE price END AS price,
           customer_id, country, ingested_at
    FROM kept, lim
)
SELECT *, quantity * price AS line_total FROM capped
