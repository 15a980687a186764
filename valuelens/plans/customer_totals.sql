-- Historical value per customer: totals, population churn rate, CLTV and its quartile.
WITH kept AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2)) AS amount
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
totals AS (
    SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transaction,
           CAST(sum(quantity) AS BIGINT) AS total_unit, CAST(sum(amount) AS DOUBLE) AS total_purchase
    FROM kept GROUP BY customer_id
),
rates AS (
    SELECT count(*) AS n, 1.0 - CAST(count(*) FILTER (WHERE total_transaction > 1) AS DOUBLE) / count(*) AS churn
    FROM totals
),
metrics AS (
    SELECT t.*, total_purchase / total_transaction AS avg_purchase_value,
           total_transaction / CAST(n AS DOUBLE) AS avg_purchase_frequency,
           0.1 * total_purchase AS profit_margin,
           (total_purchase / total_transaction) * (total_transaction / CAST(n AS DOUBLE)) AS customer_value,
           CASE WHEN churn = 0 THEN NULL
                ELSE ((total_purchase / total_transaction) * (total_transaction / CAST(n AS DOUBLE))) / churn * (0.1 * total_purchase)
           END AS cltv
    FROM totals t, rates
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY cltv) AS r, count(cltv) OVER () AS k FROM metrics
)
SELECT customer_id, total_transaction, total_unit, total_purchase, avg_purchase_value,
       avg_purchase_frequency, profit_margin, customer_value, cltv,
       CASE WHEN cltv IS NULL THEN NULL
            ELSE ['D', 'C', 'B', 'A'][CASE WHEN k = 1 THEN 1 ELSE greatest(1, (4 * (r - 1) + k - 2) // (k - 1)) END]
       END AS segment
FROM ranked
